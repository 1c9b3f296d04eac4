"""Jobs over the shared configuration: rules, palette, picklists and anchors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwise.operators import regions, rules
from cellwise.sources.tables import read_table


def unpivot_rules(spark: SparkSession, base: str) -> DataFrame:
    return rules.unpivot_rules(read_table(spark, base, "rule_matrix"))


def resolve_flag_keywords(spark: SparkSession, base: str) -> DataFrame:
    return rules.resolve_flag_keywords(unpivot_rules(spark, base))


def attach_picklists(spark: SparkSession, base: str) -> DataFrame:
    lists = rules.shared_picklists(read_table(spark, base, "picklist_values"))
    return rules.attach_picklists(resolve_flag_keywords(spark, base), lists)


def bind_rules(spark: SparkSession, base: str) -> DataFrame:
    return rules.bind_rules(attach_picklists(spark, base), read_table(spark, base, "field_specs"))


def attach_palette(spark: SparkSession, base: str) -> DataFrame:
    return rules.attach_palette(bind_rules(spark, base), read_table(spark, base, "palette"))


def distinct_keywords(spark: SparkSession, base: str) -> DataFrame:
    return rules.distinct_keywords(resolve_flag_keywords(spark, base), read_table(spark, base, "palette"))


def palette_resolution(spark: SparkSession, base: str) -> DataFrame:
    return rules.palette_resolution(read_table(spark, base, "palette"))


def anchor_specs(spark: SparkSession, base: str) -> DataFrame:
    return regions.anchor_specs(read_table(spark, base, "field_specs"))
