"""The sales cube: every measure at every level of the time, product and customer hierarchies.

Lines are summed once to the lowest cells (month, subcategory, city).  Those are
as few as the calendar, the catalog's hierarchy and the places allow, so only
they are unfolded into the level combinations.  Distinct customers don't add up;
they are counted from the other side: a customer's own cells are gathered, each
level combination reduces them to the groups that the customer belongs to, and every group gets one
count.  A customer has as many cells as there are at most, whatever they bought.

Members are numbered first, so a cell is three numbers and a group is one; names
come back at the end, when only the groups are left.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.plans.reports import lines_enriched

TIME = ["total", "year", "quarter", "month"]
PRODUCT = ["total", "category", "subcategory"]
CUSTOMER = ["total", "country", "county", "city"]
TOTAL = "Total"
#: Each member column, its hierarchy and the level from which it is shown.
MEMBERS = {"year_label": (0, 1), "quarter_label": (0, 2), "month": (0, 3), "category_name": (1, 1), "subcategory_name": (1, 2),
           "country": (2, 1), "county": (2, 2), "city": (2, 3)}
LEVELS = ["time_level", "product_level", "customer_level"]
MEASURES = {"sasia": ("quantity", "bigint"), "te_ardhura_neto": ("revenue_net", "decimal(22,2)"),
            "zbritjet": ("discount_amt", "decimal(22,2)"), "fitimi_bruto": ("gross_profit", "decimal(22,2)")}
#: A group is one number: 21 bits for the member of each hierarchy, of which the lowest 2 are its level.
_MEMBER_BITS, _LEVEL_BITS = 21, 2


def _names(hierarchy: int) -> list[str]:
    return [name for name, (h, _) in MEMBERS.items() if h == hierarchy]


def _numbered(dimension: DataFrame, hierarchy: int) -> DataFrame:
    """The lowest members of a hierarchy by name, with ``path``: the numbers of the member at each level.

    They are as few as months, subcategories or places, so one task numbers them."""
    names = _names(hierarchy)
    number = lambda level: F.dense_rank().over(Window.orderBy(*names[:level])).cast("bigint") * (1 << _LEVEL_BITS) + level
    return (dimension.select(*names).distinct()
            .select(*names, F.array(F.lit(0).cast("bigint"), *(number(i + 1) for i in range(len(names)))).alias("path")))


def _with_path(rows: DataFrame, members: DataFrame, hierarchy: int, column: str) -> DataFrame:
    """Replace the names of a hierarchy by ``column``: the member numbers of all levels in one."""
    names = _names(hierarchy)
    packed = reduce(Column.bitwiseOR, (F.shiftleft(F.col("path")[i], _MEMBER_BITS * (i - 1)) for i in range(1, len(names) + 1)))
    keyed = members.select(*(F.col(n).alias(f"_{n}") for n in names), packed.alias(column))
    same = reduce(Column.__and__, (F.col(n).eqNullSafe(F.col(f"_{n}")) for n in names))
    return rows.join(F.broadcast(keyed), same).drop(*names, *(f"_{n}" for n in names))


def _groups(cell) -> Column:
    """The groups a cell belongs to, one for each level combination."""
    def member(column: str, level: int) -> Column:
        if level == 0:
            return F.lit(0).cast("bigint")
        return F.shiftright(cell(column), _MEMBER_BITS * (level - 1)).bitwiseAND(F.lit((1 << _MEMBER_BITS) - 1))

    return F.array(*(F.shiftleft(member("t", i), 2 * _MEMBER_BITS).bitwiseOR(F.shiftleft(member("p", j), _MEMBER_BITS))
                     .bitwiseOR(member("c", k)) for i, j, k in product(*(range(len(h)) for h in (TIME, PRODUCT, CUSTOMER)))))


def _shown(members: DataFrame, hierarchy: int, levels: list[str]) -> DataFrame:
    """Every member of every level by number: its level and its names, 'Total' below it."""
    names = _names(hierarchy)
    at = lambda level: F.struct(F.col("path")[level].alias(f"_n{hierarchy}"), F.lit(levels[level]).alias(LEVELS[hierarchy]),
                                *((F.col(n) if i < level else F.lit(TOTAL)).alias(n) for i, n in enumerate(names)))
    return members.select(F.inline(F.array(*map(at, range(len(levels)))))).distinct()


def sales_cube(star: dict[str, DataFrame]) -> DataFrame:
    """One row per level combination and group of members that has fact lines."""
    sums = [F.sum(c).alias(c) for c in ["lines", *MEASURES]]
    month = F.col("month_year_key").cast("string").alias("month")
    times = _numbered(star["dim_time"].select("*", month), 0)
    products, places = _numbered(star["dim_product"], 1), _numbered(star["dim_customer"], 2)

    lines = lines_enriched(star, ["year_label", "quarter_label", "month_year_key"], _names(1)).select("*", month)
    lines = _with_path(_with_path(lines, times, 0, "t"), products, 1, "p")
    per_version = lines.groupBy("customer_key", "t", "p").agg(
        F.count("*").alias("lines"), *(F.sum(column).alias(c) for c, (column, _) in MEASURES.items()))
    buyers = star["dim_customer"].select("customer_key", "customer_id", *_names(2))
    cells = _with_path(per_version.join(buyers, "customer_key"), places, 2, "c")

    amounts = (cells.groupBy("t", "p", "c").agg(*sums)
               .select(F.explode(_groups(F.col)).alias("g"), "lines", *MEASURES).groupBy("g").agg(*sums))
    own = cells.groupBy("customer_id").agg(F.collect_set(F.struct("t", "p", "c")).alias("cells"))
    groups = F.array_distinct(F.flatten(F.transform("cells", lambda cell: _groups(lambda name: cell[name]))))
    customers = own.select(F.explode(groups).alias("g")).groupBy("g").agg(F.count("*").alias("klientet"))

    cube = amounts.join(customers, "g")
    for h, (members, levels) in enumerate([(times, TIME), (products, PRODUCT), (places, CUSTOMER)]):
        number = F.shiftright("g", _MEMBER_BITS * (2 - h)).bitwiseAND(F.lit((1 << _MEMBER_BITS) - 1))
        cube = cube.join(F.broadcast(_shown(members, h, levels)), number == F.col(f"_n{h}"))
    return cube.select(*LEVELS, *MEMBERS, "lines", *(F.col(c).cast(kind).alias(c) for c, (_, kind) in MEASURES.items()), "klientet")
