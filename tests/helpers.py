import math


def close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_equal(left, right, key):
    """Compare two lists of dicts keyed by ``key`` with float tolerance."""
    lk = {tuple(r[k] for k in key): r for r in left}
    rk = {tuple(r[k] for k in key): r for r in right}
    assert lk.keys() == rk.keys(), (sorted(lk.keys() - rk.keys())[:5], sorted(rk.keys() - lk.keys())[:5])
    for k, lrow in lk.items():
        for col, v in lrow.items():
            assert close(v, rk[k][col]), (k, col, v, rk[k][col])
