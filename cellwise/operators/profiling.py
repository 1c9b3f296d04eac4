"""What the data say about themselves: keys, references between fields, and written formats."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwise.operators.sizing import written

# Rows whose equal values rule out most sets of columns before the whole table is asked.
SAMPLE_ROWS = 20_000
# Sets of columns that one pass over a table decides on.
PASS_SETS = 64
# Accuracy of quantile sketches, quantiles at which two periods are compared, and the shift that counts as a move.
SKETCH_SIZE = 1000
DRIFT_STEPS = 200
MOVED = 0.1


def _digest(columns: Sequence[str]) -> list[Column]:
    """96 bits of the values; a null differs from every text and from a null in another column."""
    marked = [x for c in columns for x in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(*marked).alias("h1"), F.hash(*marked).alias("h2")]


def _not_unique(table: DataFrame, sets: Sequence[tuple[str, ...]]) -> set[tuple[str, ...]]:
    """Those sets of columns in which two rows of the table are equal."""
    found = set()
    for k in range(0, len(sets), PASS_SETS):
        part = sets[k : k + PASS_SETS]
        keys = F.array(*[F.struct(F.lit(i).alias("i"), *_digest(s)) for i, s in enumerate(part)])
        repeated = table.select(F.inline(keys)).groupBy("i", "h1", "h2").count().where("count > 1").select("i").distinct()
        found |= {part[r["i"]] for r in repeated.collect()}  # one row per set
    return found


def candidate_keys(table: DataFrame, columns: Sequence[str]) -> list[tuple[str, ...]]:
    """The smallest sets of ``columns`` in which no two rows are equal; null equals null.

    Sets are tried by size, and only those all of whose smaller sets fail. A sample of the rows rules out most of them; what
    it leaves is decided over the whole table. Fewer than two rows have no key.
    """
    table = written(table.select(*columns))
    if table.limit(2).count() < 2 or _not_unique(table, [tuple(columns)]):
        return []
    sample = written(table.limit(SAMPLE_ROWS))
    keys: list[tuple[str, ...]] = []
    failed: set[tuple[str, ...]] = {()}
    for size in range(1, len(columns) + 1):
        sets = [s for s in combinations(columns, size) if all(x in failed for x in combinations(s, size - 1))]
        if not sets:
            break
        refuted = _not_unique(sample, sets)
        refuted |= _not_unique(table, [s for s in sets if s not in refuted])
        keys += [s for s in sets if s not in refuted]
        failed = refuted
    return keys


def contained_sets(values: DataFrame, owner: Sequence[str]) -> DataFrame:
    """Pairs of owners where one's values all occur among the other's: ``(contained, container, distinct_values)``.

    ``values`` has the columns of ``owner``, few distinct ones, and ``value``. Values are grouped by who has them, so
    what is compared are the few groups of owners, not the values.
    """
    held = values.select(F.struct(*owner).alias("owner"), "value").where("value is not null").distinct()
    groups = held.groupBy("value").agg(F.array_sort(F.collect_set("owner")).alias("owners")).groupBy("owners").agg(F.count("*").alias("n"))
    groups = written(groups)
    sizes = groups.select(F.explode("owners").alias("contained"), "n").groupBy("contained").agg(F.sum("n").alias("distinct_values"))
    both = groups.select(F.explode("owners").alias("contained"), "owners", "n").select("contained", F.explode("owners").alias("container"), "n")
    shared = both.where("contained <> container").groupBy("contained", "container").agg(F.sum("n").alias("shared"))
    return shared.join(sizes, "contained").where("shared = distinct_values").select("contained", "container", "distinct_values")


def text_format(value: Column) -> Column:
    """The text with every run of digits as 9, of capitals as A and of other letters as a."""
    shape = value
    for letters, sign in ((r"\p{Nd}+", "9"), (r"\p{Lu}+", "A"), (r"[\p{L}&&[^\p{Lu}]]+", "a")):
        shape = F.regexp_replace(shape, letters, sign)
    return shape


def value_formats(values: DataFrame, owner: Iterable[str], share: float) -> DataFrame:
    """How many of an owner's values have each format, and whether at least ``share`` of them do."""
    owner = list(owner)
    counts = values.groupBy(*owner, text_format(F.col("value")).alias("format")).agg(F.count("*").alias("cells"))
    counts = written(counts)
    totals = counts.groupBy(*owner).agg(F.sum("cells").alias("total"))
    return counts.join(totals, owner).select(*owner, "format", "cells", (F.col("cells") >= F.lit(share) * F.col("total")).alias("common"))


def drift(numbers: DataFrame, owner: Sequence[str], period: str, value: str) -> DataFrame:
    """Quartiles of each owner's numbers per period, and the greatest change of their distribution since the period before.

    ``shift`` is the greatest difference between the shares of numbers up to any value. Each period is kept as a quantile
    sketch, which partial results are merged into; ranks are off by less than one in a hundred.
    """
    sketch = F.kll_sketch_agg_double(F.col(value).cast("double"), F.lit(SKETCH_SIZE)).alias("sketch")
    periods = numbers.groupBy(*owner, period).agg(F.count("*").alias("numbers"), sketch)
    order = Window.partitionBy(*owner).orderBy(period)
    steps = F.array(*[F.lit((i + 0.5) / DRIFT_STEPS) for i in range(DRIFT_STEPS)])
    share = lambda spread, x: F.size(F.filter(spread, lambda v: v <= x)) / DRIFT_STEPS
    changes = F.transform(F.array_union("spread", "earlier"), lambda x: F.abs(share("spread", x) - share("earlier", x)))
    spreads = written(periods.withColumn("spread", F.kll_sketch_get_quantile_double("sketch", steps)))
    compared = spreads.withColumn("previous_period", F.lag(period).over(order)).withColumn("earlier", F.lag("spread").over(order))
    return compared.withColumn("shift", F.when(F.col("earlier").isNotNull(), F.array_max(changes))).select(
        *owner, period, "numbers",
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(q / 100)).alias(f"p{q}") for q in (25, 50, 75)],
        "previous_period", "shift", (F.col("shift") > MOVED).alias("moved"),
    )
