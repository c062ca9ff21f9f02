"""A similarity join that finds all string pairs within a Levenshtein distance of two."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lendlake.operators.joins import lookup_join

# Up to this many targets, direct comparison is cheaper than generating a string's deletion variants.
MAX_DIRECT_JOIN_TARGETS = 32

# Signatures use a prefix of this length, which bounds their number. This loses no matches, and
# the edit distance is always computed on the full strings.
SIGNATURE_SPAN = 40


def match_within_two_edits(
    probes_df: DataFrame,
    targets_df: DataFrame,
    block_col: str,
    text_col: str,
    direct_partners: int = MAX_DIRECT_JOIN_TARGETS,
) -> DataFrame:
    """Match probes to targets that share a blocking key and are at most two edits away.

    Returns distinct ``(block_col, text_col, near_text, distance)`` rows. Blocks with more than
    ``direct_partners`` targets use symmetric deletion: two strings are compared only if deleting up
    to two characters from each makes them equal. That holds for every true match and few other
    pairs, so the cost scales with the number of matches instead of quadratically with block size.
    """
    not_null = f"{block_col} IS NOT NULL AND {text_col} IS NOT NULL"
    probes_df = probes_df.filter(not_null).select(block_col, text_col).distinct()
    targets_df = targets_df.filter(not_null).select(block_col, text_col).distinct()
    blocks_df = targets_df.groupBy(block_col).agg(
        expr(f"count(*) > {direct_partners} AS crowded")
    )
    left_df = _signatures(
        lookup_join(probes_df, blocks_df, [block_col], "inner"), block_col, text_col
    )
    right_df = _signatures(
        lookup_join(targets_df, blocks_df, [block_col], "inner"), block_col, text_col
    )
    # Force a sort-merge join: Spark's size estimates ignore explode, so a broadcast is unsafe.
    return (
        left_df.join(
            right_df.withColumnRenamed(text_col, "near_text").hint("merge"),
            [block_col, "signature"],
        )
        .selectExpr(
            block_col,
            text_col,
            "near_text",
            f"levenshtein({text_col}, near_text) AS distance",
        )
        .filter("distance <= 2")
        .distinct()
    )


def _signatures(df: DataFrame, block_col: str, text_col: str) -> DataFrame:
    """Hash each variant of a string with positions ``i < j`` deleted, where 0 means no deletion."""

    def delete_char(source: str, position: str) -> str:
        return (
            f"concat(left({source}, {position} - 1), substr({source}, {position} + 1))"
        )

    return (
        df.selectExpr(
            block_col,
            text_col,
            f"IF(crowded, left({text_col}, {SIGNATURE_SPAN}), '') AS span",
        )
        .selectExpr("*", "explode(sequence(0, length(span))) AS j")
        .selectExpr(block_col, text_col, "j", f"{delete_char('span', 'j')} AS shorter")
        .selectExpr("*", "explode(sequence(0, greatest(j - 1, 0))) AS i")
        .selectExpr(
            block_col, text_col, f"xxhash64({delete_char('shorter', 'i')}) AS signature"
        )
    )
