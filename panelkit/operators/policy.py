"""Row and column access policies applied as table transforms.

A row policy lets a grantee see the rows whose zip code was granted to it (in
any named policy); a column policy hides every tagged column whose tag was not
granted to the grantee. The results are views or extracts for an audience,
not a security boundary: whoever can read the files can read everything.

Strings compare exactly (case and spaces matter). Grants are small lookup
tables; the row filter is a semi join that broadcasts the grantee's zip list
after a size check, so the curated rows are never shuffled. Column tags are
schema metadata (at most one row per column), read on the driver.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.joins import lookup_join

TAG_KEY = "policy_tag"


def granted_zipcodes(zip_grants: DataFrame, grantee: str) -> DataFrame:
    """Distinct non-NULL zip codes granted to ``grantee`` under any policy."""
    return (
        zip_grants.where((F.col("grantee") == F.lit(grantee)) & F.col("zipcode").isNotNull())
        .select("zipcode")
        .distinct()
    )


def row_policy(curated: DataFrame, zip_grants: DataFrame, grantee: str) -> DataFrame:
    """The rows of ``curated`` that ``grantee`` may see; none without a grant."""
    return lookup_join(curated, granted_zipcodes(zip_grants, grantee), on="zipcode", how="left_semi")


def column_tags_of(columns: Sequence[str], column_tags: DataFrame) -> dict[str, str]:
    """Tag of each tagged column among ``columns`` (a schema-sized lookup)."""
    rows = column_tags.where(F.col("column_name").isin(*columns) & F.col(TAG_KEY).isNotNull()).collect()
    return {r["column_name"]: r[TAG_KEY] for r in rows}


def granted_tags(tag_grants: DataFrame, grantee: str) -> set[str]:
    rows = tag_grants.where(F.col("grantee") == F.lit(grantee)).select(TAG_KEY).distinct().collect()
    return {r[0] for r in rows}


def hidden_columns(columns: Sequence[str], column_tags: DataFrame, tag_grants: DataFrame, grantee: str) -> list[str]:
    """Tagged columns whose tag is not granted to ``grantee``, in table order."""
    tags = column_tags_of(columns, column_tags)
    allowed = granted_tags(tag_grants, grantee)
    return [c for c in columns if c in tags and tags[c] not in allowed]


def column_policy(curated: DataFrame, column_tags: DataFrame, tag_grants: DataFrame, grantee: str) -> DataFrame:
    """``curated`` without the columns hidden from ``grantee``; kept columns carry their tag.

    Selecting a hidden column from the result fails, as it does not exist.
    """
    cols = curated.columns
    tags = column_tags_of(cols, column_tags)
    hidden = set(hidden_columns(cols, column_tags, tag_grants, grantee))
    kept = []
    for c in cols:
        if c in hidden:
            continue
        col = F.col(c)
        kept.append(col.alias(c, metadata={TAG_KEY: tags[c]}) if c in tags else col)
    return curated.select(*kept)


def view_name(base: str, grantee: str) -> str:
    """A view name for ``grantee``: the base plus the grantee with non-word characters as '_'."""
    return f"{base}__{re.sub(r'[^0-9A-Za-z]+', '_', grantee).strip('_').lower()}"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Registers ``df`` as a named view of this session and returns it."""
    df.createOrReplaceTempView(name)
    return df


def access_summary(
    curated: DataFrame,
    zip_grants: DataFrame,
    column_tags: DataFrame,
    tag_grants: DataFrame,
) -> DataFrame:
    """Per grantee of either grant table: granted zip codes, visible rows, hidden columns.

    Visible rows come from per-zip row counts joined to the grants, so the
    curated rows are aggregated before any join and never repeated per grantee.
    """
    grantees = (
        zip_grants.select("grantee").unionByName(tag_grants.select("grantee")).distinct()
    )
    pairs = zip_grants.where(F.col("zipcode").isNotNull()).select("grantee", "zipcode").distinct()
    n_zip = pairs.groupBy("grantee").agg(F.count("*").alias("n_zipcodes"))
    per_zip = curated.groupBy("zipcode").agg(F.count("*").alias("_rows"))
    rows = (
        pairs.join(per_zip, on="zipcode", how="inner")
        .groupBy("grantee")
        .agg(F.sum("_rows").alias("n_visible_rows"))
    )
    tags = column_tags_of(curated.columns, column_tags)
    spark = curated.sparkSession
    tagged = spark.createDataFrame(list(tags.items()) or [], "column_name string, policy_tag string")
    granted = (
        tag_grants.select("grantee", TAG_KEY)
        .distinct()
        .join(tagged, on=TAG_KEY, how="inner")
        .groupBy("grantee")
        .agg(F.countDistinct("column_name").alias("_granted"))
    )
    zero = F.lit(0).cast("long")
    return (
        grantees.join(n_zip, "grantee", "left")
        .join(rows, "grantee", "left")
        .join(granted, "grantee", "left")
        .select(
            "grantee",
            F.coalesce("n_zipcodes", zero).alias("n_zipcodes"),
            F.coalesce("n_visible_rows", zero).alias("n_visible_rows"),
            (F.lit(len(tags)) - F.coalesce("_granted", zero)).cast("long").alias("n_hidden_columns"),
        )
    )
