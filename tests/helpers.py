import numpy as np
import pandas as pd


def _norm(v):
    if isinstance(v, (bytes, bytearray)):
        return v.hex()
    if v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NA or v is pd.NaT:
        return "<null>"
    if isinstance(v, (list, np.ndarray)):
        return repr([float(x) for x in v])
    return str(v)


def assert_frames_match(got: pd.DataFrame, exp: pd.DataFrame, keys=None, rtol=1e-7, atol=1e-9):
    """Same columns, same rows (compared after sorting by ``keys``), floats close."""
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), (len(got), len(exp))
    if keys:
        got = got.sort_values(keys, na_position="first").reset_index(drop=True)
        exp = exp.sort_values(keys, na_position="first").reset_index(drop=True)
    for c in exp.columns:
        a, b = got[c], exp[c]
        if len(b) and isinstance(b.iloc[0], (list, np.ndarray)) and all(isinstance(x, str) for v in b for x in v):
            ok = np.array([list(x) == list(y) for x, y in zip(a, b, strict=True)])
        elif len(b) and isinstance(b.iloc[0], (list, np.ndarray)):
            ok = np.array([len(x) == len(y) and np.allclose(x, y, rtol, atol) for x, y in zip(a, b, strict=True)])
        elif a.dtype.kind == "f" or b.dtype.kind == "f":
            ok = np.isclose(a.astype(float), b.astype(float), rtol=rtol, atol=atol, equal_nan=True)
        elif b.dtype.kind == "M":
            a = pd.to_datetime(a)
            ok = (a == b) | (a.isna() & b.isna())
        else:
            ok = a.map(_norm).values == b.map(_norm).values
        assert ok.all(), (c, a[~ok].head(3).tolist(), b[~ok].head(3).tolist())
