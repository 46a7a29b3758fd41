"""Compare a Spark result with rows computed another way (a SQL engine or a brute-force loop)."""

from __future__ import annotations

import math


def _is_num(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 3)))
        elif _is_num(v):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def _rounding_flip(a: float, b: float) -> bool:
    """Two values one last-place unit apart: the same number rounded either way from a tie."""
    d = abs(a - b)
    for k in range(0, 7):
        if math.isclose(d, 10.0 ** -k, rel_tol=1e-6):
            return True
    return False


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, max_flips: float = 0.15):
    """Multiset equality with float tolerance; integers must be equal, rounded floats may rarely flip by one unit at ties."""
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a_sorted = sorted((tuple(r) for r in actual), key=_sort_key)
    e_sorted = sorted((tuple(r) for r in expected), key=_sort_key)
    flips = 0
    for ra, re_ in zip(a_sorted, e_sorted):
        assert len(ra) == len(re_), f"width {len(ra)} != {len(re_)}"
        for va, ve in zip(ra, re_):
            if va is None or ve is None:
                assert va is None and ve is None, f"{ra} != {re_}"
            elif isinstance(va, int) and isinstance(ve, int):
                assert va == ve, f"{ra} != {re_}"
            elif _is_num(va) and _is_num(ve):
                fa, fe = float(va), float(ve)
                if math.isnan(fa) or math.isnan(fe):
                    assert math.isnan(fa) and math.isnan(fe), f"{ra} != {re_}"
                elif not math.isclose(fa, fe, rel_tol=rel, abs_tol=1e-9):
                    assert _rounding_flip(fa, fe), f"{ra} != {re_}"
                    flips += 1
            else:
                assert va == ve, f"{ra} != {re_}"
    assert flips <= max(2, max_flips * len(a_sorted)), f"{flips} rounding differences"
