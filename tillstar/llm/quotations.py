"""Reconstruct conversation threads from quoted text, using only DataFrame operations.

Messages have `message_id`, `forum` (a mailing list, channel or similar; links never cross forums), `sent` (any
sortable type), `role` and `text`. Quoted passages are detected by their `>` markers, normalised, hashed and joined to
their source messages. No step collects a forum, all copies of a passage or a whole conversation into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    equal_null,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    left,
    lit,
    lower,
    ltrim,
    max_by,
    min_by,
    octet_length,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from tillstar.llm.rows import deduplicate_by_key
from tillstar.operators.joins import lookup_join
from tillstar.operators.ordering import (
    number_rows,
    running_count,
    running_max,
    running_sum,
    with_running_aggregates,
)
from tillstar.scratch import checkpoint_as_parquet

TURNS_PER_PART = 256

_ATTRIBUTION_SUFFIX = "wrote:"
_TURN_START = "<|im_start|>"
_TURN_END = "<|im_end|>"
# Measures of overlap between a candidate parent and a quote, in priority order.
_SCORE_COLUMNS = ("telling_bytes", "own_bytes", "nested_bytes", "whole_levels")


def link_replies(messages: DataFrame) -> DataFrame:
    """Link each message to its parent and assign it to a conversation.

    Returns one row per message: conversation_id, turn, message_id, parent_id, quote_level, depth, role and `text` with
    quotes removed.

    A message's parent is the earlier message it quotes at the shallowest level. If that message is missing, a nested
    quote links it to the next ancestor. Quotes are matched by paragraph and by line, ignoring case and whitespace, so
    they may be partial or rewrapped. A message with no matched quotes starts a conversation, and its id becomes the
    conversation id. Turns are numbered from 0, ordered by depth, `sent` and id.

    Every earlier source of a quoted passage is a candidate parent. A passage is *distinctive* (`telling` in column
    names) unless it appears in different texts, as a footer does. Candidates are ranked by the amount of matching
    distinctive text, then all matching text, then the overlap of their own quotes with the nested quotes, then being
    quoted in full, then latest `sent`, then smallest id. If the best candidate matches no distinctive text, it must
    have authored the entire quote; otherwise the quoted message is treated as missing.

    Null text is treated as empty, and long text is not truncated. A null `sent` sorts first, and null forums count as
    one forum. Rows with a null id are dropped, and duplicate ids keep the latest row. Empty input gives empty output.
    """
    parsed = deduplicate_by_key(
        checkpoint_as_parquet(_parse_messages(messages)),
        "message_id",
        ["sent", "text", "fingerprints"],
    )
    parents = checkpoint_as_parquet(_find_parents(parsed))
    threaded = parsed.select("message_id", "sent").join(
        _find_roots(parents), "message_id", "left"
    )
    threaded = threaded.withColumns(
        {
            "conversation_id": coalesce("ancestor", "message_id"),
            "depth": coalesce("depth", lit(0)),
        }
    )
    ordered = with_running_aggregates(
        threaded,
        ["depth", "sent", "message_id"],
        ["conversation_id"],
        number=running_count(),
    )
    return (
        ordered.join(parents, "message_id", "left")
        .join(parsed.select("message_id", "role", "text"), "message_id")
        .withColumn("turn", col("number") - 1)
        .select(
            "conversation_id",
            "turn",
            "message_id",
            "parent_id",
            "quote_level",
            "depth",
            "role",
            "text",
        )
    )


def format_conversations(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render `link_replies` output as chats: conversation_id, part, n_turns, message_ids, parent_ids and text.

    Conversations longer than `turns_per_part` turns are split across rows. A null role is rendered as `unknown`. Turn
    markers inside a message are escaped so that it cannot be parsed as multiple turns.
    """
    content = concat(coalesce("role", lit("unknown")), lit("\n"), "text")
    escaped = replace(content, lit("<|im_"), lit("< |im_"))
    rendered = concat(lit(_TURN_START), escaped, lit(f"{_TURN_END}\n")).alias(
        "rendered"
    )
    parts = turns.groupBy(
        "conversation_id", floor(col("turn") / turns_per_part).alias("part")
    )
    sorted_turns = sort_array(
        collect_list(struct("turn", "message_id", "parent_id", rendered))
    )
    return parts.agg(sorted_turns.alias("turns")).select(
        "conversation_id",
        "part",
        size("turns").alias("n_turns"),
        col("turns.message_id").alias("message_ids"),
        col("turns.parent_id").alias("parent_ids"),
        array_join("turns.rendered", "").alias("text"),
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Extract each message's unquoted `text` and the `fingerprints` of its authored (level 0) and quoted passages.

    `wholes` holds one hash of all the words at each quote level, sorted by level.
    """
    lines = split(replace(coalesce("text", lit("")), lit("\r\n"), lit("\n")), "\n")
    parsed = messages.select(
        "message_id",
        "forum",
        "sent",
        "role",
        transform(lines, _parse_line).alias("lines"),
    )
    parsed = parsed.withColumn("lines", transform("lines", _collapse_spaces))
    parsed = parsed.withColumn(
        "lines",
        F.filter("lines", lambda line, place: ~_is_attribution_line(line, place)),
    )

    # Each unit (a paragraph or a line) is encoded as its quote level and words, separated by a tab.
    paragraphs = split(
        array_join(transform("lines", _add_paragraph_separator), ""), "\n"
    )
    single_lines = transform(
        "lines", lambda line: concat_ws("\t", line["level"], line["words"])
    )
    parsed = parsed.withColumns(
        {
            "paragraphs": _drop_empty_units(paragraphs),
            "single_lines": _drop_empty_units(single_lines),
        }
    )
    fingerprints = concat(
        _fingerprint_units(
            array_intersect("paragraphs", "single_lines"),
            is_paragraph=True,
            is_line=True,
        ),
        _fingerprint_units(
            array_except("paragraphs", "single_lines"), is_paragraph=True, is_line=False
        ),
        _fingerprint_units(
            array_except("single_lines", "paragraphs"), is_paragraph=False, is_line=True
        ),
    )
    authored_text = btrim(
        array_join(F.filter("lines", _is_authored_line)["raw"], "\n"), lit(" \t\n")
    )
    parsed = parsed.withColumns({"text": authored_text, "fingerprints": fingerprints})
    level_hashes = transform(
        sort_array(array_distinct("fingerprints.level")), _hash_quote_level
    )
    return parsed.withColumn("wholes", level_hashes).drop(
        "lines", "paragraphs", "single_lines"
    )


def _parse_line(line: Column) -> Column:
    """Parse a line into its raw text, its quote level (number of markers) and the lowercased text after the markers."""
    content = ltrim(line, lit("> \t"))
    markers = left(line, octet_length(line) - octet_length(content))
    level = F.length(markers) - F.length(replace(markers, lit(">")))
    words = trim(replace(lower(content), lit("\t"), lit(" ")))
    return struct(line.alias("raw"), level.alias("level"), words.alias("words"))


def _collapse_spaces(line: Column) -> Column:
    words = line["words"]
    return line.withField(
        "words",
        when(words.contains("  "), regexp_replace(words, " +", " ")).otherwise(words),
    )


def _is_attribution_line(line: Column, place: Column) -> Column:
    next_line = get("lines", place + 1)
    next_level = when(
        next_line["words"] == "", get("lines", place + 2)["level"]
    ).otherwise(next_line["level"])
    return line["words"].endswith(_ATTRIBUTION_SUFFIX) & (
        zeroifnull(next_level) > line["level"]
    )


def _is_authored_line(line: Column, place: Column) -> Column:
    """Check whether a line is unquoted. A blank line directly after a quote counts as part of the quote."""
    return (line["level"] == 0) & (
        (line["words"] != "") | (get("lines", place - 1)["level"] == 0)
    )


def _add_paragraph_separator(line: Column, place: Column) -> Column:
    """Prefix the line's words with a space if it continues a paragraph, or with a new unit header otherwise."""
    previous_line = get("lines", place - 1)
    is_continuation = (
        (previous_line["level"] == line["level"])
        & (previous_line["words"] != "")
        & (line["words"] != "")
    )
    unit_header = concat(lit("\n"), line["level"].cast("string"), lit("\t"))
    return concat(when(is_continuation, " ").otherwise(unit_header), line["words"])


def _drop_empty_units(units: Column) -> Column:
    return F.filter(units, lambda unit: (unit != "") & ~unit.endswith("\t"))


def _fingerprint_units(units: Column, is_paragraph: bool, is_line: bool) -> Column:
    def fingerprint(unit: Column) -> Column:
        level = substring_index(unit, "\t", 1)
        words = substr(unit.cast("binary"), F.length(level) + 2)
        return struct(
            level.cast("int").alias("level"),
            xxhash64(words).alias("hash"),
            F.length(words).alias("length"),
            lit(is_paragraph).alias("is_paragraph"),
            lit(is_line).alias("is_line"),
        )

    return transform(units, fingerprint)


def _hash_quote_level(level: Column) -> Column:
    words = F.filter(
        "lines", lambda line: (line["level"] == level) & (line["words"] != "")
    )["words"]
    return struct(level.alias("level"), xxhash64(concat_ws(" ", words)).alias("hash"))


def _find_parents(parsed: DataFrame) -> DataFrame:
    """Return message_id, parent_id and quote_level per reply. Parents are always earlier, so there are no cycles."""
    quotes = checkpoint_as_parquet(_match_quotes(parsed))
    links = quotes.filter(isnotnull("parent_id")).drop("telling")
    ambiguous = quotes.filter(isnull("parent_id")).drop("parent_id")
    if not ambiguous.isEmpty():
        links = links.unionByName(_select_best_parents(ambiguous, parsed))
    return links.groupBy("message_id").agg(
        min_by("parent_id", "quote_level").alias("parent_id"),
        F.min("quote_level").alias("quote_level"),
    )


def _match_quotes(parsed: DataFrame) -> DataFrame:
    """Return each message's quote levels that match earlier text, down to the first with an unambiguous `parent_id`.

    The parent is unambiguous if it is the only source of any of the distinctive passages. Otherwise `parent_id` is
    null and `telling` holds the hashes of those passages.
    """
    sort_key = struct("sent", "message_id").alias("place")
    text_hash = get("wholes", 0)["hash"].alias("own_words")
    units = parsed.select("forum", sort_key, text_hash, "fingerprints").select(
        "*", inline("fingerprints")
    )
    passages = units.filter(col("level") == 0).groupBy("forum", "hash")
    passages = passages.agg(
        F.min("place").alias("first"),
        count("*").alias("writers"),
        (F.min("own_words") == F.max("own_words")).alias("is_telling"),
    )
    matched = lookup_join(
        units.filter(col("level") > 0), passages, ["forum", "hash"], "inner"
    )
    matched = matched.filter(col("first") < col("place"))

    source_id, source_count, passage_hash = (
        when(col("is_telling"), col(name))
        for name in ("first.message_id", "writers", "hash")
    )
    is_unambiguous = equal_null(F.max(source_count), lit(1)) & (
        F.min(source_id) == F.max(source_id)
    )
    quotes = matched.groupBy(
        col("place.message_id").alias("message_id"), col("level").alias("quote_level")
    ).agg(
        when(is_unambiguous, F.min(source_id)).alias("parent_id"),
        when(~is_unambiguous, collect_list(passage_hash)).alias("telling"),
    )
    shallower_levels = (
        Window.partitionBy("message_id")
        .orderBy("quote_level")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        quotes.withColumn("plain", count("parent_id").over(shallower_levels))
        .filter(col("plain") == 0)
        .drop("plain")
    )


def _select_best_parents(quotes: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return message_id, quote_level and the best earlier message as parent_id, without an all-pairs comparison.

    The initial candidates are the nearest earlier message with each feature of a quote. Other messages with a feature
    are scored only if one could still beat the best initial candidate, so duplicates and footers add no extra pairs.
    """
    quote_key = ["message_id", "quote_level"]
    quote_features = checkpoint_as_parquet(
        _weight_features(_extract_features(quotes.join(parsed, "message_id")))
    )
    source_features = _extract_features(
        parsed.withColumn("quote_level", lit(0))
    ).select("trait", "sent", "message_id")
    source_features = checkpoint_as_parquet(
        lookup_join(
            source_features,
            quote_features.select("trait").distinct(),
            "trait",
            "left_semi",
        )
    )
    # Ties are broken in favour of the higher candidate number.
    candidates = number_rows(
        source_features.select("sent", "message_id").distinct(),
        ["sent", desc("message_id")],
        "candidate",
    )
    source_features = checkpoint_as_parquet(
        source_features.join(candidates.drop("sent"), "message_id")
    )
    matched = checkpoint_as_parquet(
        _match_earlier_features(quote_features, source_features)
    )

    def select_best_candidates(pairs: DataFrame) -> DataFrame:
        pair_features = (
            pairs.select(*quote_key, "candidate").distinct().join(matched, quote_key)
        )
        shared_features = pair_features.join(
            source_features.select("candidate", "trait"),
            ["candidate", "trait"],
            "left_semi",
        )
        scored = shared_features.groupBy(*quote_key, "candidate").agg(
            *(F.sum(name).alias(name) for name in _SCORE_COLUMNS),
            _count_paragraphs_and_lines(),
        )
        rank = struct(*_SCORE_COLUMNS, "candidate")
        return scored.groupBy(*quote_key).agg(
            F.max(rank).alias("best"), max_by("extent", rank).alias("written")
        )

    initial_best = checkpoint_as_parquet(
        select_best_candidates(matched.withColumnRenamed("nearest", "candidate"))
    )
    # Upper bound on the score: at best, a message matches its rarest shared feature and every more frequent one.
    frequency_window = Window.partitionBy(*quote_key).orderBy(
        desc("holders"), "whole_levels", "trait"
    )
    upper_bound = struct(
        *(F.sum(name).over(frequency_window).alias(name) for name in _SCORE_COLUMNS),
        col("nearest").alias("candidate"),
    )
    viable_features = (
        matched.withColumn("bound", upper_bound)
        .join(initial_best, quote_key)
        .filter(col("bound") > col("best"))
    )
    sort_key = struct("sent", "message_id")
    alternatives = viable_features.join(
        source_features.select("trait", "candidate", sort_key.alias("place")), "trait"
    )
    alternatives = select_best_candidates(alternatives.filter(col("place") < sort_key))

    best_matches = initial_best.union(alternatives).groupBy(*quote_key)
    best_matches = best_matches.agg(
        F.max("best").alias("best"), max_by("written", "best").alias("written")
    )
    best_matches = best_matches.join(
        quote_features.groupBy(*quote_key).agg(_count_paragraphs_and_lines()), quote_key
    ).select("*", "best.*")
    covers_full_quote = (
        (col("whole_levels") > 0)
        | (col("written.lines") == col("extent.lines"))
        | (col("written.paragraphs") == col("extent.paragraphs"))
    )
    best_matches = best_matches.filter((col("telling_bytes") > 0) | covers_full_quote)
    parents = candidates.select("candidate", col("message_id").alias("parent_id"))
    return lookup_join(best_matches, parents, "candidate", "inner").select(
        *quote_key, "parent_id"
    )


def _extract_features(messages: DataFrame) -> DataFrame:
    """Return one row per feature (`trait`) of a message's content at `quote_level` or deeper.

    There is one feature for each passage at its `nesting` relative to that level, and one for all the words from that
    level down to each deeper one. An unmodified quote has the same features as its source.
    """
    base_level = col("quote_level")

    def fingerprint_level_range(last: Column) -> Column:
        hashes = F.filter(
            "wholes", lambda entry: entry["level"].between(base_level, last["level"])
        )["hash"]
        last = last.withField("hash", xxhash64(hashes)).withField("length", lit(0))
        return last.withField("is_paragraph", lit(False)).withField(
            "is_line", lit(False)
        )

    units = messages.select(
        "*",
        inline(concat("fingerprints", transform("wholes", fingerprint_level_range))),
    )
    units = units.withColumn("nesting", col("level") - base_level).filter(
        col("nesting") >= 0
    )
    return units.withColumn("trait", xxhash64("forum", "nesting", "hash"))


def _weight_features(features: DataFrame) -> DataFrame:
    """Compute each quote feature's contribution to the score of a matching message."""
    is_base_level = col("nesting") == 0
    length = col("length")
    return features.select(
        *("message_id", "quote_level", "sent", "trait"),
        when(is_base_level & array_contains("telling", col("hash")), length)
        .otherwise(0)
        .alias("telling_bytes"),
        when(is_base_level, length).otherwise(0).alias("own_bytes"),
        when(~is_base_level, length).otherwise(0).alias("nested_bytes"),
        (length == 0).cast("int").alias("whole_levels"),
        *(
            (is_base_level & col(name)).alias(name)
            for name in ("is_paragraph", "is_line")
        ),
    )


def _count_paragraphs_and_lines() -> Column:
    """Aggregate weighted features into paragraph and line counts, excluding nested quotes."""
    paragraphs = count_if("is_paragraph").alias("paragraphs")
    lines = count_if("is_line").alias("lines")
    return struct(paragraphs, lines).alias("extent")


def _match_earlier_features(
    quote_features: DataFrame, source_features: DataFrame
) -> DataFrame:
    """Return quote features found in earlier messages, with the message count (`holders`) and `nearest` candidate."""
    combined = quote_features.withColumn("candidate", lit(0)).unionByName(
        source_features, allowMissingColumns=True
    )
    is_source = col("candidate") > 0
    aggregates = {
        "nearest": running_max("candidate"),
        "holders": running_sum(is_source.cast("int")),
    }
    combined = with_running_aggregates(
        combined, ["sent", "message_id", "candidate"], ["trait"], **aggregates
    )
    return combined.filter(~is_source & (col("holders") > 0)).drop("candidate")


def _find_roots(parents: DataFrame) -> DataFrame:
    """Return each reply's conversation root (`ancestor`) and its `depth` below that root.

    Uses pointer jumping: each pass advances to the ancestor's ancestor, so a chain of n replies takes log n passes.
    """
    depth_limit = 1
    paths = parents.select(
        "message_id",
        col("parent_id").alias("ancestor"),
        lit(1).cast("long").alias("depth"),
    )
    # Paths shorter than the current depth limit have already reached their root.
    while paths.agg(F.max("depth")).first()[0] == depth_limit:
        joined = lookup_join(
            paths.filter(col("depth") == depth_limit),
            paths.toDF("ancestor", "further", "more"),
            "ancestor",
        )
        extended = joined.select(
            "message_id",
            coalesce("further", "ancestor"),
            depth_limit + coalesce("more", lit(0)),
        )
        paths = checkpoint_as_parquet(
            paths.filter(col("depth") < depth_limit).union(extended)
        )
        depth_limit *= 2
    return paths
