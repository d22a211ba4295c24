"""Reconstruct conversation reply threads from quoted text, using only built-in Spark functions."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.distributed.joins import lookup_join
from quarterbook.distributed.numbering import with_row_number
from quarterbook.distributed.workspace import eager_shuffle_cleanup, materialize

_QUOTE_PREFIX_PATTERN = r"^[ \t>]*"
_ATTRIBUTION_PATTERN = r"(?:wrote|writes|said):$"
_SENTENCE_END_PATTERN = r"(?<=[.!?]) "

# Composite key: the conversation id (wrapped in a struct for null-safe joins) and the message's 1-based position.
_MESSAGE_KEY = ["thread", "place"]


def link_quotations(messages: DataFrame) -> DataFrame:
    """Strip quotes from each message (``conv_id``, ``turn``, ``role``, ``text``) and link it to its parent message.

    A quoted passage is a run of lines with the same depth (number of leading ``>``). It is linked to the earlier
    message in the conversation where most of it first appeared. Passages are joined on hashes of their sentences,
    lines and full text, with case and whitespace normalized, so partial and rewrapped quotes still match. A message's
    parent is the latest source among its shallowest linked quotes, or the previous message if it has none.

    Returns ``conv_id``, ``reply_order`` (1-based, depth-first with the oldest reply first), ``reply_depth``
    (0-based), ``turn``, ``reply_to`` (the parent's turn), ``role``, ``text`` and ``quotes``: each passage's ``depth``
    and source ``turn``, which is null if unmatched. All quotes, linked or not, are removed from ``text``, along with
    attribution lines such as "Kim wrote:" and the leftover blank lines.

    Null and empty texts are unchanged. Null ids form one conversation. Null turns sort last, and ties are broken by
    role and unquoted text. Duplicate rows remain separate messages. Other columns are ignored. Texts are never
    truncated, and empty input produces empty output.
    """
    with eager_shuffle_cleanup(messages.sparkSession):
        rows = messages.select(
            F.struct("conv_id").alias("thread"), "turn", "role", "text"
        )
        # Quotes can make up most of a conversation's bytes, so hash them before any shuffle.
        sort_keys = [F.asc_nulls_last("turn"), "role", "text", F.xxhash64("passages")]
        parsed = materialize(
            with_row_number(
                _parse_messages(rows), sort_keys, "place", ["thread"], counted_in=rows
            )
        )
        links = materialize(_link_passages(parsed))
        parent = F.min(F.struct("depth", -F.col("original"), "original"))[
            "original"
        ].alias("parent")
        source_turns = F.map_from_entries(
            F.collect_list(F.struct("passage", "original_turn"))
        ).alias("originals")
        replies = materialize(links.groupBy(_MESSAGE_KEY).agg(parent, source_turns))
        tree = parsed.select(_MESSAGE_KEY).join(
            replies.drop("originals"), _MESSAGE_KEY, "left"
        )
        tree = materialize(
            tree.withColumn("parent", F.coalesce("parent", F.col("place") - 1))
        )
        parents = parsed.select(
            "thread", F.col("place").alias("parent"), F.col("turn").alias("reply_to")
        )
        threaded = lookup_join(tree, parents, ["thread", "parent"], "left").join(
            _walk_depth_first(tree), _MESSAGE_KEY
        )

    def resolve_quote(passage):
        turn = F.try_element_at("originals", passage["passage"])
        return F.struct(passage["depth"].alias("depth"), turn.alias("turn"))

    quotes = F.filter(
        F.arrays_zip("passages.passage", "passages.depth"),
        lambda passage: passage["depth"] > 0,
    )
    return (
        parsed.select(*_MESSAGE_KEY, "turn", "role", "text", quotes.alias("quotes"))
        .join(threaded.join(replies.drop("parent"), _MESSAGE_KEY, "left"), _MESSAGE_KEY)
        .withColumn("quotes", F.transform("quotes", resolve_quote))
        .select(
            "thread.conv_id",
            "reply_order",
            "reply_depth",
            "turn",
            "reply_to",
            "role",
            "text",
            "quotes",
        )
    )


def format_conversations(linked: DataFrame, messages_per_part: int = 64) -> DataFrame:
    """Group linked messages by ``conv_id`` and 0-based ``part`` into a ``messages`` array in reply order.

    Long conversations are split into parts so that no single row or task has to hold an entire conversation.
    """
    part = F.floor((F.col("reply_order") - 1) / messages_per_part).alias("part")
    messages = F.sort_array(F.collect_list(F.struct(*linked.drop("conv_id").columns)))
    return linked.groupBy("conv_id", part).agg(messages.alias("messages"))


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row. A plain column would be inlined into each lambda that uses it."""
    return df.withColumn(name, F.explode(F.array(value)))


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Strip quotes from ``text`` and add all ``passages``, quoted or not, with full-text, line and sentence hashes."""

    def parse_line(raw, index):
        depth = F.regexp_count(
            F.regexp_extract(raw, _QUOTE_PREFIX_PATTERN, 0), F.lit(">")
        )
        content = F.trim(
            F.regexp_replace(
                F.lower(F.regexp_replace(raw, _QUOTE_PREFIX_PATTERN, "")),
                r"(?U)\s{2,}|[^\S ]",
                " ",
            )
        )
        return F.struct(
            index.alias("index"),
            raw.alias("raw"),
            depth.alias("depth"),
            content.alias("content"),
        )

    def line_at(line, offset):
        return F.get("lines", line["index"] + offset)

    def is_passage_start(line):
        previous = line_at(line, -1)
        either_blank = (previous["content"] == "") | (line["content"] == "")
        return previous.isNull() | (previous["depth"] != line["depth"]) | either_blank

    def build_passage(first_line, index):
        end = F.coalesce(F.get("openers", index + 1)["index"], F.size("lines"))
        contents = F.slice("lines", first_line["index"] + 1, end - first_line["index"])[
            "content"
        ]
        return F.struct(
            index.alias("passage"),
            first_line["depth"].alias("depth"),
            contents.alias("contents"),
        )

    def hash_passage(passage):
        full_text = F.array_join(passage["contents"], " ")
        units = F.array_distinct(
            F.concat(
                F.array(full_text),
                passage["contents"],
                F.split(full_text, _SENTENCE_END_PATTERN),
            )
        )
        units = F.transform(
            units,
            lambda unit: F.struct(
                F.xxhash64(unit).alias("hash"), F.length(unit).alias("size")
            ),
        )
        return F.struct(
            passage["passage"].alias("passage"),
            passage["depth"].alias("depth"),
            units.alias("units"),
        )

    def is_body_line(line):
        next_line = F.when(
            line_at(line, 1)["content"] == "", line_at(line, 2)
        ).otherwise(line_at(line, 1))
        is_attribution = F.when(
            next_line["depth"] > 0, line["content"].rlike(_ATTRIBUTION_PATTERN)
        ).otherwise(False)
        is_blank_after_quote = F.when(
            line_at(line, -1)["depth"] > 0, line["content"] == ""
        ).otherwise(False)
        return (line["depth"] == 0) & ~is_attribution & ~is_blank_after_quote

    messages = _with_column_evaluated_once(
        messages,
        "lines",
        F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), parse_line),
    )
    messages = _with_column_evaluated_once(
        messages, "openers", F.filter("lines", is_passage_start)
    )
    passages = F.filter(
        F.transform("openers", build_passage),
        lambda passage: passage["contents"][0] != "",
    )
    body_text = F.btrim(
        F.array_join(F.filter("lines", is_body_line)["raw"], "\n"), F.lit("\r\n")
    )
    text = F.when(F.array_max("lines.depth") > 0, body_text).otherwise(F.col("text"))
    passages = F.transform(passages, hash_passage).alias("passages")
    return messages.select("thread", "turn", "role", text.alias("text"), passages)


def _link_passages(parsed: DataFrame) -> DataFrame:
    """Find each quoted passage's ``original``, if any. Each hash has one source per thread, so joins cannot fan out."""
    passages = parsed.select(*_MESSAGE_KEY, "turn", F.inline("passages"))
    units = passages.select(
        *_MESSAGE_KEY, "turn", "passage", "depth", F.inline("units")
    )
    first_occurrence = F.min("place").alias("original"), F.min_by(
        "turn", "place"
    ).alias("original_turn")
    sources = materialize(
        units.where(F.col("depth") == 0)
        .groupBy("thread", "hash")
        .agg(*first_occurrence)
    )
    quoted = units.where(F.col("depth") > 0).drop("turn")
    matches = lookup_join(quoted, sources, ["thread", "hash"]).where(
        F.col("original") < F.col("place")
    )
    scores = matches.groupBy(
        *_MESSAGE_KEY, "passage", "depth", "original", "original_turn"
    ).agg(F.sum("size").alias("size"))
    best_match = F.max(F.struct("size", "original", "original_turn"))
    links = scores.groupBy(*_MESSAGE_KEY, "passage", "depth").agg(
        best_match.alias("best")
    )
    return links.select(
        *_MESSAGE_KEY, "passage", "depth", "best.original", "best.original_turn"
    )


def _walk_depth_first(tree: DataFrame) -> DataFrame:
    """Compute each message's ``reply_order`` and ``reply_depth``, for reply trees of any size and shape.

    Builds an Euler tour that enters each message (step ``place``) and later exits it (step ``-place``), with each
    step pointing to its predecessor. Pointer jumping then ranks the steps in log n rounds of joins on unique keys.
    Finished conversations are excluded from later rounds.
    """
    children = with_row_number(tree, ["place"], "birth", ["thread", "parent"])

    def build_edge(node, index, from_step, to_step):
        fields = {"owner": node, "gap": index, "back": from_step, "step": to_step}
        return F.struct(
            *(F.lit(value).cast("bigint").alias(name) for name, value in fields.items())
        )

    # Gap n of a message is the tour edge after its n-th reply. Grouping by gap pairs each step with its predecessor.
    node = F.col("place")
    parent = F.col("parent")
    rank = F.col("birth")
    half_edges = F.array(
        build_edge(node, 0, node, None),
        build_edge(parent, rank - 1, None, node),
        build_edge(parent, rank, -node, None),
    )
    edges = children.select("thread", F.inline(half_edges)).groupBy(
        "thread", "owner", "gap"
    )
    steps = edges.agg(
        F.max("back").alias("back"),
        F.coalesce(F.max("step"), -F.col("owner")).alias("step"),
    )
    steps = materialize(
        steps.where(F.col("step") != 0).select("thread", "step", "back")
    )
    tour_lengths = materialize(steps.groupBy("thread").agg(F.count("*").alias("size")))
    counters = {
        "entered": (F.col("step") > 0).cast("bigint"),
        "walked": F.lit(1).cast("bigint"),
    }
    active = materialize(
        lookup_join(steps, tour_lengths, "thread").withColumns(counters)
    )

    [(max_length,)] = tour_lengths.agg(F.max("size")).collect()
    finished, stride = [active.limit(0)], 1
    while stride < (max_length or 0):
        previous = active.select(
            "thread",
            F.col("step").alias("back"),
            F.struct("back", *counters).alias("earlier"),
        )
        sums = {
            name: F.col(name) + F.coalesce(F.col("earlier")[name], F.lit(0))
            for name in counters
        }
        jumped = active.where(F.col("back").isNotNull()).join(
            previous, ["thread", "back"]
        )
        jumped = jumped.withColumns({**sums, "back": F.col("earlier.back")}).select(
            *active.columns
        )
        active = materialize(active.where(F.col("back").isNull()).union(jumped))
        stride = 2 * stride
        finished.append(active.where(F.col("size") <= stride))
        active = active.where(F.col("size") > stride)
    entry_steps = reduce(DataFrame.union, finished).where(F.col("step") > 0)
    depth_expr = "2 * entered - walked - 1 as reply_depth"
    return entry_steps.selectExpr(
        "thread", "step as place", "entered as reply_order", depth_expr
    )
