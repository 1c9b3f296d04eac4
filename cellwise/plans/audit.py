"""Jobs that look for mistakes in returns, templates and the upload register, and name what to mend."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwise.functions.cells import value_number
from cellwise.operators import cells as cell_ops
from cellwise.operators import regions, rules
from cellwise.operators.formulas import column_number, formula_dependencies as linked_formulas
from cellwise.operators.sizing import written
from cellwise.plans import embedded, locate
from cellwise.plans.publish import STAFF_COMPARED, pivot_dataset
from cellwise.plans.register import read_cover_sheets
from cellwise.plans.validate import validate_workbooks
from cellwise.sources.tables import CELL_KEY, landed_cells, raw_cells, read_table

# Cell references have up to three column letters.
SUM_OF_RANGE = r"^=SUM\(([A-Z]{1,3})([0-9]{1,18}):([A-Z]{1,3})([0-9]{1,18})\)$"
# Each block of rows whose numbers are added up in advance holds so many of the next smaller ones.
SUM_BLOCK = 16
# Sheets that hold a workbook's own configuration under column names.
CONFIG_TABLES = ("DataSet", "Rules", "Palette", "MetaData")


def match_unknown_submitters(spark: SparkSession, base: str) -> DataFrame:
    """Submitters whose name is the organisation on the cover sheet of an upload without a known submitter.

    Names are equal without white space and case. A submitter is named only when exactly one matches.
    """
    submitters = read_table(spark, base, "submitters").select("submitter_id", regions.squash(F.col("org_name")).alias("name"))
    unknown = read_table(spark, base, "uploads").select("upload_id", "submitter_id").join(submitters, "submitter_id", "left_anti")
    covers = read_cover_sheets(spark, base).select("upload_id", "organisation")
    named = submitters.where("name <> ''").groupBy("name").agg(F.array_sort(F.collect_set("submitter_id")).alias("found"))
    matched = (
        unknown.select("upload_id").join(covers, "upload_id", "left")
        .withColumn("name", regions.squash(F.col("organisation"))).join(named, "name", "left")
    )
    candidates = F.coalesce("found", F.array().cast("array<bigint>"))
    return matched.select(
        "upload_id", "organisation", candidates.alias("candidates"),
        F.when(F.size(candidates) == 1, candidates[0]).alias("submitter_id"),
    )


def formula_dependencies(spark: SparkSession, base: str) -> DataFrame:
    """How many formulas each formula refers to, how deep its chain of references goes and whether it is circular."""
    return linked_formulas(raw_cells(spark, base, [*CELL_KEY, "cell_formula"]))


def _sized_block(size: int, block: Column) -> Column:
    return F.struct(F.lit(size).alias("size"), block.alias("block"))


def range_sums(ranges: DataFrame, numbers: DataFrame) -> DataFrame:
    """``sum`` of the numbers in each cell's ranges: rows ``r1`` to ``r2`` of column ``c`` in its sheet.

    Numbers are added up in blocks of 1, 16, 256 ... rows, and each range is cut into the largest blocks that fill it. So a
    running total down a long column looks up a few dozen sums instead of every number above it, and nothing is subtracted.
    """
    column = ["upload_id", "sheet_name", "c"]
    numbers = written(numbers)
    last = numbers.agg(F.max("r")).first()[0] or 0
    sizes = [1]
    while sizes[-1] * SUM_BLOCK <= last:
        sizes.append(sizes[-1] * SUM_BLOCK)
    block = lambda row, size: F.floor(row / size)
    sums = (
        numbers.select(*column, "x", F.explode(F.array(*[_sized_block(n, block(F.col("r"), n)) for n in sizes])).alias("at"))
        .groupBy(*column, "at.size", "at.block").agg(F.sum("x").alias("x"))
    )

    first, end = F.least("r1", F.lit(last + 1)), F.least("r2", F.lit(last)) + 1
    listed = lambda a, b: F.when(a < b, F.sequence(a, b - 1)).otherwise(F.array().cast("array<bigint>"))
    pieces = []
    for n in sizes:
        a, b = F.ceil(first / n), block(end, n)
        if n < sizes[-1]:
            inner_a, inner_b = F.ceil(first / (n * SUM_BLOCK)), block(end, n * SUM_BLOCK)
            found = F.when(
                inner_a < inner_b, F.concat(listed(a, inner_a * SUM_BLOCK), listed(inner_b * SUM_BLOCK, b))
            ).otherwise(listed(a, b))
        else:
            found = listed(a, b)
        pieces.append(F.transform(found, partial(_sized_block, n)))
    wanted = ranges.select(*CELL_KEY, "c", F.explode(F.concat(*pieces)).alias("at")).select(*CELL_KEY, "c", "at.size", "at.block")
    return wanted.join(sums, [*column, "size", "block"]).groupBy(*CELL_KEY).agg(F.sum("x").alias("sum"))


def recheck_sum_formulas(spark: SparkSession, base: str) -> DataFrame:
    """Totals of ``=SUM(range)`` formulas recomputed from the range's numbers, against the stored result."""
    text = F.upper(F.regexp_replace("cell_formula", r"[\s$]+", ""))
    part = lambda n: F.regexp_extract(text, SUM_OF_RANGE, n)
    formulas = landed_cells(spark, base, ["cell_formula", "value", "native_type"]).where(text.rlike(SUM_OF_RANGE)).select(
        *CELL_KEY, "cell_formula", value_number(F.col("value"), F.col("native_type")).alias("stored"),
        *[f(column_number(part(1)), column_number(part(3))).alias(n) for f, n in ((F.least, "c1"), (F.greatest, "c2"))],
        *[f(part(2).cast("bigint"), part(4).cast("bigint")).alias(n) for f, n in ((F.least, "r1"), (F.greatest, "r2"))],
    )
    formulas = written(formulas)
    sums = range_sums(
        formulas.select(*CELL_KEY, "r1", "r2", F.explode(F.sequence("c1", "c2")).alias("c")),
        landed_cells(spark, base, ["value", "native_type"]).where(F.col("native_type").isin("int", "float")).select(
            "upload_id", "sheet_name", F.col("row_id").alias("r"), F.col("column_id").alias("c"), value_number(F.col("value")).alias("x")
        ).join(formulas.select("upload_id", "sheet_name").distinct(), ["upload_id", "sheet_name"], "left_semi"),
    )
    computed = F.coalesce("sum", F.lit(0.0))
    return formulas.join(sums, list(CELL_KEY), "left").select(
        *CELL_KEY, "cell_formula", "stored", computed.alias("computed"),
        F.coalesce(F.abs(F.col("stored") - computed) < 1e-6, F.lit(False)).alias("agrees"),
    )


def suggest_start_cells(spark: SparkSession, base: str) -> DataFrame:
    """For datasets whose start text is missing, the cell of the sheet whose text comes nearest to it.

    Texts may differ in three tenths of the start text's characters. Cells of another length than that allows are not compared.
    """
    specs = read_table(spark, base, "field_specs").select("dataset_id", "sheet_name", "start_text").distinct()
    lost = locate.anchor_problems(spark, base).where("problem = 'missing_start'").select("upload_id", "dataset_id")
    landed = raw_cells(spark, base, ["upload_id", "sheet_name"]).distinct()
    missing = written(
        lost.join(specs, "dataset_id").join(landed, ["upload_id", "sheet_name"], "left_semi")
        .withColumn("allowed", F.floor(F.length("start_text") * 3 / 10).cast("int"))
    )
    cells = raw_cells(spark, base, [*CELL_KEY, "value"]).where(F.col("value").isNotNull())
    near = (
        cells.join(missing, ["upload_id", "sheet_name"])
        .where(F.abs(F.length("value") - F.length("start_text")) <= F.col("allowed"))
        .withColumn("distance", F.levenshtein("value", "start_text"))
        .where(F.col("distance") <= F.col("allowed"))
    )
    keys = ["upload_id", "dataset_id", "sheet_name", "start_text"]
    best = near.groupBy(*keys).agg(F.min(F.struct("distance", "row_id", "column_id", F.col("value").alias("found_text"))).alias("best"))
    return missing.join(best, keys, "left").select(*keys, "best.found_text", "best.row_id", "best.column_id", "best.distance")


RESULT_KEY = ["upload_id", "dataset_id", "field_id", "anchor_row", "anchor_column", "end_row", "row_id", "rule_id", "rule_type"]


def rule_change_impact(spark: SparkSession, base: str) -> DataFrame:
    """How verdicts change when workbooks with their own rules are checked by the shared ones."""
    own = embedded.validate_trusted_config(spark, base).select(*RESULT_KEY, F.col("result").alias("own"), F.lit(None).cast("int").alias("shared"))
    old = raw_cells(spark, base, ["upload_id", "sheet_name"]).where("sheet_name = 'DataSet'").select("upload_id").distinct()
    shared = validate_workbooks(spark, base).join(old, "upload_id", "left_semi").select(
        *RESULT_KEY, F.lit(None).cast("int").alias("own"), F.col("result").alias("shared")
    )
    # Both sides have one row per key, and grouping takes null keys as equal.
    pairs = own.unionByName(shared).groupBy(*RESULT_KEY).agg(F.max("own").alias("own_result"), F.max("shared").alias("shared_result"))
    return pairs.groupBy("dataset_id", "field_id", "rule_id", "rule_type", "own_result", "shared_result").agg(
        F.count("*").alias("checks"), F.count_distinct("upload_id").alias("uploads")
    )


def check_embedded_config(spark: SparkSession, base: str) -> DataFrame:
    """Entries of workbooks' own configuration that never apply or would stop their validation."""
    cells = raw_cells(spark, base, [*CELL_KEY, "value"]).where(
        F.col("sheet_name").isin("DataSet", "Rules", "Palette", "PickList", "MetaData")
    )
    old = cells.where("sheet_name = 'DataSet'").select("upload_id").distinct()
    config = written(cells.join(old, "upload_id", "left_semi").distinct())
    fields = embedded.embedded_field_specs(config).select("upload_id", "dataset_id", "field_id").distinct()
    datasets = cell_ops.cells_to_table(config, "DataSet", embedded.DATASET_HEADERS).select(
        "upload_id", F.coalesce("DataSetID", "DataSet").alias("item")
    )
    palette = embedded.embedded_palette(config)
    lists = rules.picklists_from_cells(config)
    rule_rows = cell_ops.cells_to_table(config, "Rules", ("RuleID", "DataSetID", "FieldID")).select(
        "upload_id", F.col("RuleID").alias("item"), F.col("DataSetID").alias("dataset_id"), F.col("FieldID").alias("field_id")
    )
    keywords = rules.resolve_flag_keywords(embedded.embedded_rules(config)).select("upload_id", "keyword")
    known = palette.select("upload_id", "keyword").unionByName(lists.select("upload_id", "keyword"))
    foreign = F.col("python_formula").isNotNull() & F.col("formula").isNull() & ~F.col("keyword").isin(list(rules.BUILTIN_PREDICATES))
    found = {
        "undeclared_field": rule_rows.join(fields, ["upload_id", "dataset_id", "field_id"], "left_anti"),
        "unknown_keyword": keywords.join(known, ["upload_id", "keyword"], "left_anti").withColumnRenamed("keyword", "item"),
        "foreign_formula": palette.where(foreign).withColumnRenamed("keyword", "item"),
        "undeclared_dataset": cell_ops.cells_to_table(config, "MetaData", ("DataSetID",))
        .withColumnRenamed("DataSetID", "item").join(datasets, ["upload_id", "item"], "left_anti"),
    }
    parts = [df.where("item is not null").select("upload_id", F.lit(name).alias("problem"), "item") for name, df in found.items()]
    return reduce(DataFrame.unionByName, parts).distinct()


def repeated_config_headers(spark: SparkSession, base: str) -> DataFrame:
    """Column names that a configuration sheet of a workbook repeats, ignoring case; none of that sheet's rows is used."""
    cells = raw_cells(spark, base, [*CELL_KEY, "value"]).where((F.col("row_id") == 1) & F.col("sheet_name").isin(*CONFIG_TABLES))
    return cell_ops.repeated_headers(cells.distinct())


def copied_returns(spark: SparkSession, base: str, threshold: float = 0.5) -> DataFrame:
    """Pairs of uploads that share at least ``threshold`` of their staff records.

    Two such uploads share a record among the rarest ``n - threshold * n + 1`` of each, so
    only those are matched; the pairs found are then counted over all records.
    Records that one upload alone has are counted but never matched.
    """
    record = F.to_json(F.struct("StaffRef", *STAFF_COMPARED), {"ignoreNullFields": "false"})
    records = written(
        pivot_dataset(spark, base, "Staff").select("upload_id", F.xxhash64(record).alias("h1"), F.hash(record).alias("h2")).distinct()
    )
    uses = records.groupBy("h1", "h2").agg(F.count("*").alias("uses"))
    sizes = records.groupBy("upload_id").agg(F.count("*").alias("n"))
    counted = written(records.join(uses, ["h1", "h2"]).join(sizes, "upload_id"))
    # How common the records up to the last one needed are, from counts per upload and number of uses.
    steps = counted.groupBy("upload_id", "n", "uses").agg(F.count("*").alias("k"))
    before = Window.partitionBy("upload_id").orderBy("uses").rowsBetween(Window.unboundedPreceding, -1)
    needed = F.col("n") - F.ceil(F.col("n") * threshold) + 1
    limits = (
        steps.withColumn("before", F.coalesce(F.sum("k").over(before), F.lit(0))).where(F.col("before") < needed)
        .groupBy("upload_id").agg(F.max("uses").alias("limit"))
    )
    rare = written(counted.where("uses > 1").join(limits, "upload_id").where("uses <= limit").select("h1", "h2", "upload_id", "n"))
    a, b = (rare.select("h1", "h2", F.col("upload_id").alias(i), F.col("n").alias(n)) for i, n in (("a", "n_a"), ("b", "n_b")))
    alike = F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * threshold
    pairs = written(a.join(b, ["h1", "h2"]).where((F.col("a") < F.col("b")) & alike).select("a", "b", "n_a", "n_b").distinct())
    common = counted.where("uses > 1").select("upload_id", "h1", "h2")
    shared = (
        pairs.join(common.withColumnRenamed("upload_id", "a"), "a")
        .join(common.withColumnRenamed("upload_id", "b"), ["b", "h1", "h2"])
        .groupBy("a", "b", "n_a", "n_b").agg(F.count("*").alias("shared"))
    )
    similarity = F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))
    return shared.where(similarity >= threshold).select(
        F.col("a").alias("upload_id"), F.col("b").alias("other_upload_id"), "shared", similarity.alias("similarity")
    )
