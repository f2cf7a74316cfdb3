"""SCD2 step, replay and conflict rules on small built rows."""

import datetime as dt
from decimal import Decimal

import pytest

from martforge.operators.scd2 import Scd2ConflictError, Scd2Spec, scd2_step

SPEC = Scd2Spec(natural_key="id", surrogate_key="k", plain_tracked=["price", "name"],
                null_safe_tracked=["cost"])
DIM_SCHEMA = ("k bigint, id bigint, name string, price decimal(10,2), cost decimal(10,2), "
              "unit string, effective_from date, effective_to date, is_current boolean, dw_version smallint")
SRC_SCHEMA = "id bigint, name string, price decimal(10,2), cost decimal(10,2), unit string"
D0, D1 = dt.date(2024, 1, 1), dt.date(2025, 6, 1)


def _dim(spark, rows):
    return spark.createDataFrame(rows, DIM_SCHEMA)


def _src(spark, rows):
    return spark.createDataFrame(rows, SRC_SCHEMA)


def test_changes_new_members_and_untracked(spark):
    dim = _dim(spark, [
        (1, 1, "a", Decimal("10.00"), None, "pc", D0, None, True, 1),
        (2, 2, "b", Decimal("20.00"), Decimal("5.00"), "pc", D0, None, True, 1),
        (3, 3, "c", Decimal("30.00"), Decimal("5.00"), "pc", D0, None, True, 1),
        (4, 4, "d", Decimal("40.00"), None, "pc", D0, None, True, 1),
        (5, 5, "e", Decimal("50.00"), None, "pc", D0, None, True, 1),
    ])
    src = _src(spark, [
        (1, "a", Decimal("11.00"), None, "pc"),        # price change
        (2, "b", Decimal("20.00"), None, "pc"),        # cost 5 -> null
        (3, "c", Decimal("30.00"), Decimal("5.00"), "box"),   # untracked only
        (4, "d", Decimal("40.00"), Decimal("1.00"), "pc"),    # cost null -> 1
        (6, "f", Decimal("60.00"), None, "pc"),        # new member
    ])                                                 # 5 vanished: stays current
    res = scd2_step(dim, src, SPEC, D1)
    rows = {(r.id, r.dw_version): r for r in res.dimension.collect()}
    assert len(rows) == 9
    assert rows[(1, 1)].effective_to == D1 - dt.timedelta(days=1) and not rows[(1, 1)].is_current
    assert rows[(1, 2)].is_current and rows[(1, 2)].price == Decimal("11.00") and rows[(1, 2)].effective_from == D1
    assert (2, 2) in rows and (4, 2) in rows
    assert (3, 2) not in rows and rows[(3, 1)].unit == "pc" and rows[(3, 1)].is_current
    assert rows[(5, 1)].is_current
    assert rows[(6, 1)].effective_from == D1 and rows[(6, 1)].is_current
    keys = [r.k for r in rows.values()]
    assert len(set(keys)) == len(keys) and min(r.k for r in res.opened.collect()) > 5


def test_rerun_changes_nothing(spark):
    dim = _dim(spark, [(1, 1, "a", Decimal("10.00"), None, "pc", D0, None, True, 1)])
    src = _src(spark, [(1, "a", Decimal("11.00"), None, "pc")])
    once = scd2_step(dim, src, SPEC, D1).dimension
    twice = scd2_step(once, src, SPEC, D1 + dt.timedelta(days=1)).dimension
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_second_change_same_day_is_an_error(spark):
    dim = _dim(spark, [(1, 1, "a", Decimal("10.00"), None, "pc", D0, D1 - dt.timedelta(days=1), False, 1),
                       (2, 1, "a", Decimal("11.00"), None, "pc", D1, None, True, 2)])
    src = _src(spark, [(1, "a", Decimal("12.00"), None, "pc")])
    with pytest.raises(Scd2ConflictError) as e:
        scd2_step(dim, src, SPEC, D1)
    assert e.value.keys == [1]
