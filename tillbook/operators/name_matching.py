"""Fuzzy-match names to the catalog within edit distance 2, with exact results and no pairwise comparison.

Two names are within edit distance 2 if deleting characters reduces them to the same string with at most two
gaps (deletion positions) in total, where a shared gap counts once, as a substitution. Names are therefore
joined on their deletion variants. Catalog names with the same variant and gaps are equally good matches,
so only the first is kept, which avoids hot join keys.

Not every position needs to be tried. The first edit can be assumed to be where the two names' prefixes
diverge, and the last where their suffixes diverge. A name has few such branch positions, regardless of
its length or how much boilerplate it shares with other names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import count_true, explode_structs, make_struct
from tillbook.functions.text import title_case
from tillbook.operators.joins import lookup
from tillbook.operators.ordering import with_row_number
from tillbook.operators.shaping import aggregate_by, repartition_if_small, union_by_name
from tillbook.storage import materialize

MAX_DISTANCE = 2

# Sentinel for both the end of a name and an unused deletion.
NO_GAP = -1


def _explode_prefixes(names: DataFrame) -> DataFrame:
    """Explode each name and its reverse into prefix hashes, with the next character (`letter`) and its index (`place`)."""
    directions = [
        make_struct(forward=F.lit(True), text="name"),
        make_struct(forward=F.lit(False), text=F.reverse("name")),
    ]
    return (
        names.select(
            "id", "listed", F.length("name").alias("size"), explode_structs(directions)
        )
        .withColumn("depth", F.explode(F.sequence(F.lit(0), "size")))
        .selectExpr(
            "id",
            "listed",
            "forward",
            "xxhash64(forward, left(text, depth)) AS stem",
            f"if(depth < size, ascii(substr(text, depth + 1, 1)), {NO_GAP}) AS letter",
            "if(forward, depth, size - 1 - depth) AS place",
        )
    )


def _with_branch_positions(names: DataFrame) -> DataFrame:
    """Add the positions where catalog and query names diverge, by prefix (`front`) and by suffix (`back`)."""
    prefixes = _explode_prefixes(repartition_if_small(names, "id"))
    in_catalog = F.col("listed")
    next_char = F.col("letter")

    def char_range(condition: Column) -> Column:
        return F.when(
            F.bool_or(condition),
            F.array(
                F.min(F.when(condition, next_char)), F.max(F.when(condition, next_char))
            ),
        )

    char_ranges = prefixes.groupBy("stem").agg(
        char_range(in_catalog).alias("known"), char_range(~in_catalog).alias("wanted")
    )
    branching_prefixes = materialize(
        char_ranges.filter(F.array_size(F.array_union("known", "wanted")) > 1)
    )
    other_side_range = F.when(in_catalog, F.col("wanted")).otherwise(F.col("known"))
    branch_positions = (
        lookup(prefixes, branching_prefixes, ["stem"], "inner")
        .filter(
            (next_char != NO_GAP) & (other_side_range != F.array(next_char, next_char))
        )
        .groupBy("id")
        .agg(
            F.expr("collect_list(place) FILTER (WHERE forward) AS front"),
            F.expr("collect_list(place) FILTER (WHERE NOT forward) AS back"),
        )
    )
    return names.join(branch_positions.hint("merge"), "id", "left")


def _generate_deletion_keys(names: DataFrame) -> DataFrame:
    """Generate a 128-bit join key for each deletion variant of a name, with its `low` and `high` gap positions.

    The character after the first deletion is also tried, to cover names that differ by two adjacent insertions.
    """
    variant_sql = "left(name, first) || substr(name, first + 2, second - first - 1) || substr(name, second + 2)"
    first_deletions = names.selectExpr(
        "id",
        "name",
        "back",
        f"explode(array_append(nvl(front, array()), {NO_GAP})) AS first",
    )
    return (
        repartition_if_small(first_deletions, "id", "first")
        .withColumn("size", F.length("name"))
        .withColumn(
            "second",
            F.expr("explode(array_union(nvl(back, array()), array(first + 1, size)))"),
        )
        .filter("first < second")
        .selectExpr(
            "id",
            "first",
            f"{variant_sql} AS rest",
            f"if(second < size, second - int(first >= 0), {NO_GAP}) AS gap",
        )
        .selectExpr(
            "id",
            "xxhash64(0, rest) AS key_high",
            "xxhash64(1, rest) AS key_low",
            "least(first, gap) AS low",
            "greatest(first, gap) AS high",
        )
    )


def _distance_from_gaps() -> Column:
    query_gaps = [F.col("low"), F.col("high")]
    catalog_gaps = [F.col("known_low"), F.col("known_high")]
    same_gaps = (query_gaps[0] == catalog_gaps[0]) & (query_gaps[1] == catalog_gaps[1])
    shared_gap_count = count_true(
        (gap != NO_GAP) & gap.isin(*catalog_gaps) for gap in query_gaps
    )
    return count_true(gap != NO_GAP for gap in query_gaps + catalog_gaps) - F.least(
        shared_gap_count, F.when(~same_gaps, 1)
    )


def find_closest_names(names: DataFrame) -> DataFrame:
    """Return each row that is not `listed`, with the closest listed name as `match` and its Levenshtein `distance`.

    `names` must be unique on `name`. Ties go to the first name in code point order.
    Both columns are null if no listed name is within two edits.
    """
    indexed_names = with_row_number(names, ["name"], "id")
    names_with_branches = materialize(_with_branch_positions(indexed_names))
    catalog_keys = (
        _generate_deletion_keys(names_with_branches.filter("listed"))
        # Repartition on the join key so the aggregation and the join share one shuffle.
        .repartition("key_high", "key_low")
        .groupBy(
            "key_high",
            "key_low",
            F.col("low").alias("known_low"),
            F.col("high").alias("known_high"),
        )
        .agg(F.min("id").alias("match_id"))
    )
    best_matches = (
        _generate_deletion_keys(names_with_branches.filter("NOT listed"))
        # Force a sort-merge join: Spark underestimates the exploded rows and would otherwise broadcast them.
        .join(catalog_keys.hint("merge"), ["key_high", "key_low"])
        .withColumn("distance", _distance_from_gaps())
        .filter(F.col("distance") <= MAX_DISTANCE)
        .groupBy("id")
        .agg(F.min(F.struct("distance", "match_id")).alias("best"))
        .select("id", "best.*")
    )
    matches = lookup(
        best_matches,
        indexed_names.selectExpr("id AS match_id", "name AS match"),
        ["match_id"],
    )
    return (
        indexed_names.filter("NOT listed")
        .join(matches, "id", "left")
        .select(*names.columns, "match", "distance")
    )


def match_product_names(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return each sold product name missing from the catalog, with its row count and closest catalog match, if any."""
    sold_names = sales.select(
        F.col("product_name").alias("name"), F.lit(False).alias("listed")
    )
    catalog_names = products.select(
        title_case("product_name").alias("name"), F.lit(True).alias("listed")
    )
    names = aggregate_by(
        union_by_name([sold_names, catalog_names]),
        ["name"],
        row_count=F.count("*"),
        listed=F.bool_or("listed"),
    )
    return find_closest_names(names).selectExpr(
        "name AS product_name", "row_count", "match AS catalog_name", "distance"
    )
