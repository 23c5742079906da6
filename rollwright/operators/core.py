"""Reusable table operators.

Each operator is a plain function from DataFrames to a DataFrame, written with
the DataFrame API so Catalyst can push filters and prune columns through it.
Grouping and ranking operators always partition by their keys (never a global
window), and every pick among rows has a total order so results repeat.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OrderSpec = Sequence[str | Column]


def _order(order: OrderSpec) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def first_per_group(df: DataFrame, keys: Sequence[str], order: OrderSpec) -> DataFrame:
    """Keep one row per key: the first under ``order`` (row_number over a keyed window)."""
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_version(df: DataFrame, keys: Sequence[str], version: str = "cID") -> DataFrame:
    """The row with the highest legacy version per natural key.

    Exact copies share their version, so which copy survives does not matter.
    """
    return first_per_group(df, keys, [F.col(version).desc()])


def flag_first(df: DataFrame, keys: Sequence[str], order: OrderSpec, name: str) -> DataFrame:
    """Keep every row and mark the first of each group in boolean column ``name``."""
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    return df.withColumn(name, F.row_number().over(w) == F.lit(1))


def rank_with_count(df: DataFrame, keys: Sequence[str], order: OrderSpec, rank_col: str = "rank",
                    count_col: str = "group_rows") -> DataFrame:
    """``rank`` under ``order`` (ties share a rank) beside the group's row count."""
    ordered = Window.partitionBy(*keys).orderBy(*_order(order))
    whole = Window.partitionBy(*keys)
    return df.withColumn(rank_col, F.rank().over(ordered)).withColumn(count_col, F.count(F.lit(1)).over(whole))


def any_flag(cond: Column) -> Column:
    """Aggregate: true if any row matches; null counts as false."""
    return F.coalesce(F.bool_or(F.coalesce(cond, F.lit(False))), F.lit(False))


def ordered_list(c: Column, sep: str, distinct: bool = True) -> Column:
    """Aggregate: values sorted ascending and joined by ``sep``; nulls skipped; null when empty."""
    gathered = F.collect_set(c) if distinct else F.collect_list(c)
    joined = F.array_join(F.array_sort(gathered), sep)
    return F.when(F.size(gathered) > 0, joined)


def stitch(text: Column, seq: Column) -> Column:
    """Aggregate: text pieces concatenated in ``seq`` order with no separator."""
    pieces = F.array_sort(F.collect_list(F.struct(seq.alias("s"), text.alias("t"))))
    return F.array_join(F.transform(pieces, lambda p: p["t"]), "")


def lookup_prior_year(df: DataFrame, keys: Sequence[str], year: str, cols: dict[str, str]) -> DataFrame:
    """Values of exactly the previous year of the same key (a gap is not bridged).

    ``df`` holds at most one row per key and year, so the row before in year
    order is the only candidate: one keyed window, no self-join. ``cols`` maps
    source column to the output name of its prior-year value. Null keys have no previous year.
    """
    w = Window.partitionBy(*keys).orderBy(year)
    before = F.lag(F.struct(F.col(year).alias("_year"), *[F.col(s).alias(d) for s, d in cols.items()])).over(w)
    follows = F.try_add(F.col("_before._year"), F.lit(1)) == F.col(year)
    for k in keys:
        follows = follows & F.col(k).isNotNull()
    return df.withColumn("_before", before).withColumns(
        {d: F.when(follows, F.col(f"_before.{d}")) for d in cols.values()}).drop("_before")


def join_asof(left: DataFrame, right: DataFrame, keys: Sequence[str], left_value: str, right_step: str,
              right_cols: Sequence[str]) -> DataFrame:
    """For each left row, the right row of the same keys with the greatest step not above the value.

    Every step becomes the range up to the next step of its key, so a value
    falls into one range at most and the match is a plain equi-join with a range condition:
    Spark broadcasts a small step table by itself, and splits hot keys of a
    large one. Rows without a match keep nulls; of steps tied on position the largest wins.
    """
    kcols = [f"_k_{k}" for k in keys]
    match = F.struct(*[F.col(c).alias(c) for c in right_cols])
    steps = (right.filter(F.col(right_step).isNotNull())
             .groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col(right_step).alias("_from")).agg(F.max(match).alias("_m"))
             .withColumn("_to", F.lead("_from").over(Window.partitionBy(*kcols).orderBy("_from"))))
    value = F.col(left_value)
    inside = (value >= F.col("_from")) & (F.col("_to").isNull() | (value < F.col("_to")))
    joined = left.join(steps, [*[left[k] == steps[f"_k_{k}"] for k in keys], inside], "left")
    return joined.select(*[left[c] for c in left.columns], F.col("_from").alias(right_step),
                         *[F.col(f"_m.{c}").alias(c) for c in right_cols])


def diff_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], left_name: str, right_name: str,
              side_col: str = "side") -> DataFrame:
    """Keys present on exactly one side, labelled by which side holds them."""
    lm = left.select(*keys).distinct().withColumn("_l", F.lit(True))
    rm = right.select(*keys).distinct().withColumn("_r", F.lit(True))
    both = lm.join(rm, on=list(keys), how="full_outer")
    return (both.filter(F.col("_l").isNull() | F.col("_r").isNull())
            .select(*keys, F.when(F.col("_l"), F.lit(left_name)).otherwise(F.lit(right_name)).alias(side_col)))


def unpivot_groups(df: DataFrame, ids: Sequence[str], groups: Iterable[dict[str, Column]], keep: str = "keep",
                   distinct: bool = False) -> DataFrame:
    """Column groups to rows in one scan: an array of structs, filtered, then inlined.

    Each group is a mapping of output field to expression and must contain a
    boolean ``keep`` field that decides whether the group yields a row.
    With ``distinct`` the groups of one input row that give equal rows yield
    one row; this is deduplication inside the row, so no shuffle is needed.
    """
    return df.select(*ids, F.inline(group_rows(groups, keep, distinct)))


def group_rows(groups: Iterable[dict[str, Column]], keep: str = "keep", distinct: bool = False) -> Column:
    """The rows ``unpivot_groups`` yields for one input row, as an array of structs.

    Useful before a shuffle: the array is usually far narrower than the
    columns it is computed from, so it can travel in their place and be
    inlined after the shuffle.
    """
    # A group's fields are only evaluated when the group fires (a CASE branch), so rows pay for the groups
    # they hold, not for every group.
    entries = [F.when(F.coalesce(g[keep], F.lit(False)), F.struct(*[e.alias(k) for k, e in g.items() if k != keep]))
               for g in groups]
    arr = F.filter(F.array(*entries), lambda s: s.isNotNull())
    return F.array_distinct(arr) if distinct else arr


def insert_missing(target: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Re-runnable append: rows of ``new`` whose key is absent from ``target``.

    The batch is not deduplicated; a null key never matches and is always added.
    """
    return target.unionByName(new.join(target.select(*key).distinct(), on=list(key), how="left_anti"))


def insert_ignore(target: DataFrame, new: DataFrame, key: Sequence[str], order: OrderSpec) -> DataFrame:
    """Append rows whose key is absent, keeping only the first row of a key repeated in the batch."""
    return insert_missing(target, first_per_group(new, key, order), key)


def update_from(target: DataFrame, src: DataFrame, key: Sequence[str], assignments: dict[str, str]) -> DataFrame:
    """Update through a join: matched rows take ``src`` values (nulls included); row count never changes.

    ``src`` must hold at most one row per key; ``assignments`` maps target column to source column.
    """
    s = src.select(*key, F.lit(True).alias("_hit"), *[F.col(v).alias(f"_new_{k}") for k, v in assignments.items()])
    joined = target.join(s, on=list(key), how="left")
    for k in assignments:
        joined = joined.withColumn(k, F.when(F.col("_hit"), F.col(f"_new_{k}")).otherwise(F.col(k)))
    return joined.select(*target.columns)


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """Conditional update of named columns: ``when(cond, new).otherwise(old)``."""
    for name, value in assignments.items():
        df = df.withColumn(name, F.when(F.coalesce(cond, F.lit(False)), value).otherwise(F.col(name)))
    return df


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; a null condition keeps the row."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def changed_rows(pairs: Sequence[tuple[Column, Column]]) -> Column:
    """True when any pair differs null-safely."""
    out = F.lit(False)
    for a, b in pairs:
        out = out | ~a.eqNullSafe(b)
    return out


def add_column_if_missing(df: DataFrame, name: str, dtype: str, expr: Column | None = None) -> DataFrame:
    """Re-runnable schema evolution: add ``name`` only when the table lacks it."""
    if name.lower() in (c.lower() for c in df.columns):
        return df
    return df.withColumn(name, (expr if expr is not None else F.lit(None)).cast(dtype))


def template_names(columns: Sequence[str], template: Sequence[str]) -> list[str]:
    """The name that each column takes in a table with the columns ``template``.

    Names match ignoring case. A column that the template does not know takes
    the template's name at its position, unless the table has that one already; otherwise it keeps its own.
    """
    known = {t.lower(): t for t in template}
    held = {c.lower() for c in columns}
    names = []
    for i, column in enumerate(columns):
        name = known.get(column.lower())
        if name is None and i < len(template) and template[i].lower() not in held:
            name = template[i]
        names.append(name or column)
    return names


def align_columns(df: DataFrame, template: Sequence[str]) -> DataFrame:
    """Rename columns to a template's by name, or by position where the template does not know the name."""
    return df.toDF(*template_names(df.columns, template))


# --- lookups and joins ---------------------------------------------------------------------------------------

def lookup_best(left: DataFrame, right: DataFrame, keys: Sequence[str], order: OrderSpec, how: str = "left") -> DataFrame:
    """Top one right row per key under a total ``order``, joined to every left row of that key.

    The right side is reduced first (one keyed window), so the join never fans out.
    """
    return left.join(first_per_group(right, keys, order), on=list(keys), how=how)


def lookup_aggregate(left: DataFrame, right: DataFrame, keys: Sequence[str], aggs: dict[str, Column],
                     zero: dict[str, Column] | None = None) -> DataFrame:
    """Correlated aggregate: aggregate ``right`` per key, left-join it, and give childless rows ``zero`` values."""
    agg = right.groupBy(*keys).agg(*[e.alias(n) for n, e in aggs.items()])
    out = left.join(agg, on=list(keys), how="left")
    for name, value in (zero or {}).items():
        out = out.withColumn(name, F.coalesce(F.col(name), value))
    return out


def join_normalized(left: DataFrame, right: DataFrame, key_exprs: dict[str, tuple[Column, Column]],
                    how: str = "inner") -> DataFrame:
    """Equi-join on normalised keys: each entry names a key and its (left, right) expressions."""
    lk = left.withColumns({f"_nk_{k}": l for k, (l, _) in key_exprs.items()})
    rk = right.withColumns({f"_nk_{k}": r for k, (_, r) in key_exprs.items()})
    cond = [lk[f"_nk_{k}"].eqNullSafe(rk[f"_nk_{k}"]) for k in key_exprs]
    out = lk.join(rk, cond, how)
    return out.drop(*[lk[f"_nk_{k}"] for k in key_exprs]).drop(*[rk[f"_nk_{k}"] for k in key_exprs])


def filter_by_scalar(df: DataFrame, column: str, one_row: DataFrame, op: str = "==") -> DataFrame:
    """Filter by an uncorrelated scalar subquery (one row, one column), kept inside the plan."""
    value = one_row.scalar()
    ops = {"==": lambda a, b: a == b, "<": lambda a, b: a < b, "<=": lambda a, b: a <= b,
           ">": lambda a, b: a > b, ">=": lambda a, b: a >= b}
    return df.filter(ops[op](F.col(column), value))


# --- aggregation ---------------------------------------------------------------------------------------------

def representative_row(df: DataFrame, keys: Sequence[str], order: str | Column, cols: Sequence[str]) -> DataFrame:
    """One repeatable survivor per group: the columns of the row with the smallest ``order``."""
    order_col = F.col(order) if isinstance(order, str) else order
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*cols), order_col).alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def nest_children(df: DataFrame, keys: Sequence[str], cols: Sequence[str], name: str = "children") -> DataFrame:
    """Child rows of each key as a sorted array of structs (JSON-ready with ``to_json``)."""
    return df.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(*cols))).alias(name))


# --- numbering -----------------------------------------------------------------------------------------------

def continue_sequence(new: DataFrame, existing: DataFrame, keys: Sequence[str], seq: str, order: OrderSpec,
                      out: str | None = None) -> DataFrame:
    """Number new rows per parent key after the parent's current maximum ``seq`` (from 1 when it has none)."""
    top = existing.groupBy(*keys).agg(F.max(seq).alias("_top"))
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    numbered = new.join(top, on=list(keys), how="left").withColumn(
        out or seq, F.try_add(F.coalesce(F.col("_top"), F.lit(0)), F.row_number().over(w)))
    return numbered.drop("_top")


def assign_keys(df: DataFrame, natural_key: Sequence[str], name: str = "id") -> DataFrame:
    """Surrogate key children can join to: a hash of the natural key, equal across runs and executors.

    No global counter is involved, so assigning keys needs no single-task window. Each value is
    hashed behind its length (null as ``-``), so different keys never give the same text.
    """
    texts = [F.col(c).cast("string") for c in natural_key]
    parts = [F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return df.withColumn(name, F.md5(F.concat(*parts)))


# --- sets, sorting, literal tables ---------------------------------------------------------------------------

def union_tagged(frames: dict[str, DataFrame], tag_col: str = "source") -> DataFrame:
    """``UNION ALL`` of differently shaped tables by column name, each row tagged with its source."""
    tagged = [df.withColumn(tag_col, F.lit(tag)) for tag, df in frames.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def union_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right).distinct()


def sort_report(df: DataFrame, order: OrderSpec) -> DataFrame:
    """Order a report (a range-partitioned sort, so it scales past one task)."""
    return df.orderBy(*_order(order))


def filter_pattern(df: DataFrame, column: str, include: str | None = None, exclude: str | None = None) -> DataFrame:
    """Keep rows whose ``column`` matches ``include`` and not ``exclude`` (case-insensitive regular expressions)."""
    c = F.col(column)
    cond = F.lit(True)
    if include:
        cond = cond & c.rlike(f"(?i){include}")
    if exclude:
        cond = cond & ~F.coalesce(c.rlike(f"(?i){exclude}"), F.lit(False))
    return df.filter(F.coalesce(cond, F.lit(False)))


def explode_json(df: DataFrame, column: str, element_schema: str, keep: Sequence[str] = ()) -> DataFrame:
    """A JSON array column to typed rows (one row per element), keeping the ``keep`` columns."""
    parsed = F.from_json(F.col(column), f"array<{element_schema}>")
    return df.select(*keep, F.inline_outer(parsed))


def preview_changes(current: DataFrame, proposed: DataFrame, key: Sequence[str], cols: Sequence[str],
                    added: str | None = None) -> DataFrame:
    """Preview an update before writing it: one row per key and column whose value would change.

    Keys present on one side only are reported too (old or new value null).
    Values are compared null-safely and shown as text. ``added`` names a
    boolean column that marks keys which ``current`` lacks.
    """
    cur = current.select(*key, F.lit(True).alias("_held"), *[F.col(c).alias(f"_old_{c}") for c in cols])
    new = proposed.select(*key, *[F.col(c).alias(f"_new_{c}") for c in cols])
    joined = cur.join(new, on=list(key), how="full_outer")
    diffs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_old_{c}").cast("string").alias("old_value"),
                               F.col(f"_new_{c}").cast("string").alias("new_value"),
                               (~F.col(f"_old_{c}").eqNullSafe(F.col(f"_new_{c}"))).alias("_changed")) for c in cols])
    marks = [F.col("_held").isNull().alias(added)] if added else []
    return joined.select(*key, *marks, F.inline(F.filter(diffs, lambda s: s["_changed"]))).drop("_changed")
