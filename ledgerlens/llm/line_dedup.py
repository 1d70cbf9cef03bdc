"""Line deduplication by exact match or small edit distance, using only DataFrame functions.

Exact duplicates are removed first, so a line that appears on every page enters the edit-distance join once. For
the distinct lines, only the hashes of their segments and probes are shuffled. Lines that share a hash are compared
in a semi-join, which checks for an earlier match without emitting pairs. Lines under a hot key, such as those from
one template, are repartitioned by their remaining text; a key that stays hot is split into blocks of bounded size.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    least,
    length,
    lit,
    pmod,
    posexplode,
    reverse,
    sequence,
    size,
    split,
    struct,
    trim,
    when,
    xxhash64,
)

from ledgerlens.functions.columns import with_column_evaluated_once
from ledgerlens.llm.edit_distance import (
    MAX_EDITS,
    banded_distance,
    common_prefix_length,
    bigram_sketch,
    segment_remainders,
    segment_keys,
    passes_sketch_filter,
)
from ledgerlens.llm.frames import materialise_lookup_table, store, select_texts

BLOCK_LINES = 2048
_MAX_REFINEMENTS = 8
_POSITION_COLUMNS = ["doc_id", "line_no"]
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_REMOVE_LINES_SQL = r"""
    if(removed IS NULL, text, transform(array(split(text, '\n')), lines ->
        array_join(transform(array_except(sequence(0, size(lines) - 1), removed), at -> lines[at]), '\n'))[0])
"""


def deduplicate_lines(
    documents: DataFrame,
    max_edits: int = 2,
    min_chars: int = 20,
    carry: Column | None = None,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Remove exact and near-duplicate lines across documents.

    Each output row has ``doc_id``, ``n_removed``, ``n_near`` (removed lines that were not exact duplicates) and
    the remaining ``text``.

    A line is removed if it equals an earlier line, ordered by ``doc_id`` and then position, or if both have at
    least ``min_chars`` characters and are within ``max_edits`` edits. Lines are compared against the input, so the
    earlier line may be removed too. Texts are split on line feeds, leading and trailing spaces are ignored, and
    blank lines are always kept.

    A null text is treated as empty, and texts and lines are never truncated. Rows with the same id are treated as
    copies of one document and have the same line numbers removed. Rows with a null id are dropped. Other columns
    are ignored, but the ``carry`` expression can refer to them and is passed through as ``carried``.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be from 0 to {MAX_EDITS}")
    texts = select_texts(documents, carried=carry)
    lines = (
        texts.select("doc_id", posexplode(split("text", "\n")).alias("line_no", "line"))
        .withColumns({"line": trim("line"), "scope": lit(0).cast("long")})
        .filter(r"ascii(line) > 32 OR line RLIKE '\\S'")
    )
    line_keys = store(_build_line_keys(lines, max_edits, min_chars))
    candidates = _find_candidate_lines(lines, line_keys, max_edits, block_lines)
    near_duplicates = _near_copies(
        _split_hot_keys(candidates, max_edits, block_lines), max_edits
    )
    removals = (
        line_keys.filter("is_copy")
        .select(*_POSITION_COLUMNS, "is_copy")
        .union(near_duplicates.withColumn("is_copy", lit(False)))
    )
    removals = removals.groupBy("doc_id").agg(
        collect_set("line_no").alias("removed"),
        size(collect_set(when(~col("is_copy"), col("line_no")))).alias("n_near"),
    )
    texts_with_removals = texts.join(
        materialise_lookup_table(removals, "4 * size(removed)"), "doc_id", "left"
    )
    return with_column_evaluated_once(
        texts_with_removals, "text", expr(_REMOVE_LINES_SQL)
    ).selectExpr(
        "doc_id",
        "coalesce(array_size(removed), 0) AS n_removed",
        "coalesce(n_near, 0) AS n_near",
        *texts.columns[1:],
    )


def _build_line_keys(lines: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Return each line's position and ``is_copy`` flag, plus segment ``keys`` for long enough first occurrences."""
    lines = lines.withColumns(
        {name: xxhash64(lit(name), "line") for name in _DIGEST_COLUMNS}
    )
    occurrences = lines.groupBy(_DIGEST_COLUMNS).agg(
        F.min(struct(_POSITION_COLUMNS)).alias("first"), count("*").alias("copies")
    )
    flagged_lines = lines.join(
        materialise_lookup_table(occurrences.filter("copies > 1").drop("copies")),
        _DIGEST_COLUMNS,
        "left",
    ).select(
        *_POSITION_COLUMNS,
        "line",
        "scope",
        length("line").alias("length"),
        coalesce(struct(_POSITION_COLUMNS) > col("first"), lit(False)).alias("is_copy"),
    )
    is_eligible = ~col("is_copy") & (col("length") >= min_chars)
    keys = when(
        is_eligible, segment_keys(col("line"), col("length"), max_edits, col("scope"))
    )
    return flagged_lines.select(*_POSITION_COLUMNS, "is_copy", keys.alias("keys"))


def _find_candidate_lines(
    lines: DataFrame, line_keys: DataFrame, max_edits: int, block_lines: int
) -> DataFrame:
    """Return one row per line and shared join key, including the line's text."""
    entries = line_keys.select(
        *_POSITION_COLUMNS, posexplode("keys").alias("number", "key")
    )
    entries = entries.withColumn("indexed", col("number") <= max_edits)
    hits = _filter_shared_keys(entries, block_lines).groupBy(_POSITION_COLUMNS)
    hits = materialise_lookup_table(
        hits.agg(collect_set(struct("key", "indexed", "blocks")).alias("hits")),
        "40 * size(hits)",
    )
    candidates = store(
        lines.join(hits, _POSITION_COLUMNS).withColumn(
            "sketch", bigram_sketch(col("line"))
        )
    )
    return candidates.select(
        *_POSITION_COLUMNS,
        "line",
        "sketch",
        "scope",
        col("line").alias("rest"),
        inline("hits"),
    )


def _filter_shared_keys(entries: DataFrame, block_lines: int) -> DataFrame:
    """Keep entries whose key is indexed by one line and indexed or probed by another; add its ``blocks`` count."""
    shared_keys = entries.groupBy("key").agg(
        count("*").alias("lines"), F.max("indexed").alias("indexed")
    )
    shared_keys = shared_keys.filter("lines > 1 AND indexed").select(
        "key", ceil(col("lines") / block_lines).alias("blocks")
    )
    return entries.join(materialise_lookup_table(shared_keys), "key")


def _split_hot_keys(suspects: DataFrame, max_edits: int, block_lines: int) -> DataFrame:
    """Replace hot keys with finer ones for as long as that adds no comparisons. The matches are unaffected."""

    def estimate_hot_key_cost(df: DataFrame) -> int:
        return df.filter("blocks > 1").agg(F.sum("blocks")).first()[0] or 0

    resolved_dfs = []
    cost = estimate_hot_key_cost(suspects)
    while cost and len(resolved_dfs) < _MAX_REFINEMENTS:
        refined = store(
            _refine_keys(suspects.filter("blocks > 1"), max_edits, block_lines).select(
                suspects.columns
            )
        )
        if (refined_cost := estimate_hot_key_cost(refined)) > cost:
            break
        resolved_dfs.append(suspects.filter("blocks = 1"))
        suspects, cost = refined, refined_cost
    return reduce(DataFrame.union, resolved_dfs, suspects)


def _refine_keys(
    hot_key_lines: DataFrame, max_edits: int, block_lines: int
) -> DataFrame:
    """Rekey lines after stripping each key's common segment, prefix and suffix, which contain no edits."""
    remainder, scope = col("rest"), col("scope")
    stripped = hot_key_lines.withColumn(
        "rest", explode(segment_remainders(remainder, col("key"), max_edits, scope))
    )
    prefix_length = common_prefix_length(remainder)
    suffix_length = least(
        common_prefix_length(reverse(remainder)),
        F.min(length(remainder)) - prefix_length,
    )
    entries = (
        stripped.join(
            materialise_lookup_table(
                stripped.groupBy("key").agg(
                    prefix_length.alias("head"), suffix_length.alias("tail")
                )
            ),
            "key",
        )
        .withColumns(
            {
                "rest": expr("substring(rest, head + 1, length(rest) - head - tail)"),
                "scope": col("key"),
            }
        )
        .drop("key", "blocks")
        .select(
            "*",
            posexplode(
                segment_keys(remainder, length(remainder), max_edits, scope)
            ).alias("number", "key"),
        )
    )
    return _filter_shared_keys(
        entries.withColumn("indexed", col("indexed") & (col("number") <= max_edits)),
        block_lines,
    )


def _near_copies(suspects: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of candidates within ``max_edits`` of an earlier candidate, once per key and block."""
    later = suspects.withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    ).alias("later")
    earlier = suspects.withColumn(
        "block", pmod(xxhash64(*_POSITION_COLUMNS), "blocks")
    ).alias("earlier")
    is_candidate_pair = expr(
        "later.key = earlier.key AND later.block = earlier.block AND (later.indexed OR earlier.indexed) AND"
        " (earlier.doc_id < later.doc_id OR earlier.doc_id = later.doc_id AND earlier.line_no < later.line_no)"
    )
    is_match = when(
        passes_sketch_filter(col("later.sketch"), col("earlier.sketch"), max_edits),
        banded_distance(col("later.line"), col("earlier.line"), max_edits) <= max_edits,
    )
    return later.join(earlier, is_candidate_pair & is_match, "left_semi").select(
        _POSITION_COLUMNS
    )
