"""Set-based SCD Type 2 step.

Given the current dimension snapshot and the source rows at ``as_of``:
  * keys with no version get version 1 from as_of;
  * keys whose current version differs in a tracked column are closed
    (effective_to = as_of - 1 day, is_current false) and a new version
    dw_version+1 opens from as_of with every attribute from the source;
  * everything else is carried unchanged (inactive or vanished members stay
    current, untracked attribute changes open nothing).
One left join of source to the current rows classifies every key; the result
is the union of untouched history, closed rows and opened rows, written as a
new snapshot by the caller.  Two changes of one key at one as_of (a current
version opened on or after as_of that would change again) would give an
empty validity range; that is reported as an error listing the keys.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.session import new_run_dir
from martforge.operators.keys import assign_keys, max_key
from martforge.sources.feeds import date_lit


class Scd2ConflictError(ValueError):
    """Raised when an SCD2 step would produce an empty validity range.

    Every conflicting key is written to a table that the message names."""

    def __init__(self, conflicts: DataFrame):
        self.spark, self.path = conflicts.sparkSession, new_run_dir(conflicts.sparkSession, "scd2-conflicts")
        conflicts.write.parquet(self.path)
        total = self.spark.read.parquet(self.path).count()
        super().__init__(f"{total} key(s) change twice at one as_of; all of them are listed in {self.path}")

    @property
    def keys(self) -> list:
        """All conflicting keys, read when asked for."""
        return [r[0] for r in self.spark.read.parquet(self.path).collect()]


@dataclass
class Scd2Spec:
    natural_key: str
    surrogate_key: str
    plain_tracked: list[str]          # a <> b; a null on either side is no change
    null_safe_tracked: list[str] = field(default_factory=list)  # IS DISTINCT FROM
    # refresh of date-dependent attributes on rows opened or closed by the step
    on_touch: Callable[[DataFrame, Column], DataFrame] | None = None


HISTORY_COLUMNS = ["effective_from", "effective_to", "is_current", "dw_version"]


def change_condition(spec: Scd2Spec, cur: str = "_c_") -> Column:
    cond = F.lit(False)
    for c in spec.plain_tracked:
        cond = cond | F.coalesce(F.col(c) != F.col(cur + c), F.lit(False))
    for c in spec.null_safe_tracked:
        cond = cond | ~F.col(c).eqNullSafe(F.col(cur + c))
    return cond


def classify(dim: DataFrame, src: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Source rows with status new / changed / same against the current version."""
    tracked = spec.plain_tracked + spec.null_safe_tracked
    cur = (dim.filter("is_current")
           .select(F.col(spec.natural_key),
                   *[F.col(c).alias("_c_" + c) for c in tracked],
                   F.col("effective_from").alias("_c_effective_from"),
                   F.col("dw_version").alias("_c_dw_version")))
    j = src.join(cur, spec.natural_key, "left")
    status = (F.when(F.col("_c_dw_version").isNull(), "new")
              .when(change_condition(spec), "changed").otherwise("same"))
    return j.withColumn("_status", status)


def conflicts(classified: DataFrame, spec: Scd2Spec, as_of) -> DataFrame:
    """Keys whose current version starts on/after as_of and would change."""
    return (classified.filter((F.col("_status") == "changed")
                              & (F.col("_c_effective_from") >= date_lit(as_of)))
            .select(F.col(spec.natural_key).alias("natural_id"),
                    F.col("_c_effective_from").alias("effective_from")))


@dataclass
class Scd2Result:
    dimension: DataFrame
    opened: DataFrame       # rows opened by this step (new and changed)
    classified: DataFrame


def scd2_step(dim: DataFrame, src: DataFrame, spec: Scd2Spec, as_of,
              check_conflicts: bool = True, start_key: int | None = None) -> Scd2Result:
    """One SCD2 run.  ``src`` carries the dimension's attribute columns (no
    surrogate key, no history columns); ``dim`` is the current snapshot.

    With ``check_conflicts`` the run fails before building anything when a
    key would change twice at one as_of.  A caller that validates the written
    result instead (closed rows ending before they start are exactly those
    keys) passes False and saves that pass.  ``start_key`` is the largest
    existing key, if already known."""
    as_of_c = date_lit(as_of)
    attr_cols = [c for c in dim.columns if c not in HISTORY_COLUMNS and c != spec.surrogate_key]
    classified = classify(dim, src, spec)
    if check_conflicts:
        bad = conflicts(classified, spec, as_of)
        if not bad.isEmpty():
            raise Scd2ConflictError(bad)

    touched = classified.filter(F.col("_status") != "same")
    opened = touched.select(
        *[F.col(c) for c in attr_cols],
        as_of_c.alias("effective_from"),
        F.lit(None).cast("date").alias("effective_to"),
        F.lit(True).alias("is_current"),
        F.coalesce(F.col("_c_dw_version") + 1, F.lit(1)).cast("smallint").alias("dw_version"))
    if spec.on_touch is not None:
        opened = spec.on_touch(opened, as_of_c)
    start = max_key(dim, spec.surrogate_key) if start_key is None else start_key
    opened = assign_keys(opened.select(*attr_cols, *HISTORY_COLUMNS), spec.surrogate_key,
                         [spec.natural_key, "dw_version"], start=start)

    # Read from the stored new rows, so that source and dimension are compared once.
    changed_keys = opened.filter(F.col("dw_version") > 1).select(spec.natural_key)
    current = dim.filter("is_current")
    closing = current.join(changed_keys, spec.natural_key, "left_semi")
    closed = (closing.withColumn("effective_to", F.date_sub(as_of_c, 1))
              .withColumn("is_current", F.lit(False)))
    if spec.on_touch is not None:
        closed = spec.on_touch(closed, as_of_c)
    untouched = (dim.filter(~F.col("is_current"))
                 .unionByName(current.join(changed_keys, spec.natural_key, "left_anti")))
    cols = dim.columns
    new_dim = untouched.select(*cols).unionByName(closed.select(*cols)).unionByName(opened.select(*cols))
    return Scd2Result(new_dim, opened.select(*cols), classified)
