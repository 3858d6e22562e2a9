"""Format conversations for training and parse the formatted output.

A turns table has `conv_id`, `turn` and `role`, plus `parts` (an array of typed content parts), plain `text`, or both.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    get,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carelens.llm.arrays import row_slices
from carelens.llm.chat_template import (
    ATTACHMENT_TYPES,
    PART_FIELDS,
    ChatTemplate,
    TokenExpansion,
    Flattener,
    fragment,
    literally,
    part,
    split_into_parts,
)
from carelens.llm.corpus import configure_arrow_batch_size, text_or_empty
from carelens.llm.tokens import WordwiseTokenizer, read_tokenizer, splits_at_words
from carelens.operators.joins import broadcast_if_small, skew_join
from carelens.operators.numbering import number_rows
from carelens.operators.rows import with_column_once
from carelens.sources.storage import materialize

# Estimated size of one step of a turn, excluding its strings.
_OVERHEAD_BYTES = 32
_BATCH_ROWS = 256
_PIECE_KEYS = ["conv_id", "piece", "pieces"]
_DIGEST_SCHEMA = """
    n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint,
    n_attachments bigint, n_tokens bigint
"""


@dataclass(frozen=True)
class ChatFormat:
    """Configuration for `format_chats`.

    The loss mask covers the text parts of `trained_roles`, plus their end-of-turn markers if `train_turn_end` is set.
    Text tokens are counted with the `tokenizers` file at `tokenizer_path`, and each marker counts as one token.
    Conversations larger than roughly `piece_bytes` are split at turn boundaries into pieces that fit that limit or
    contain a single turn.
    """

    template: ChatTemplate = ChatTemplate()
    expansion: TokenExpansion = TokenExpansion()
    trained_roles: tuple[str, ...] = ("assistant",)
    train_turn_end: bool = False
    tokenizer_path: str | None = None
    piece_bytes: int = 4 << 20


def format_chats(turns: DataFrame, config: ChatFormat = ChatFormat()) -> DataFrame:
    """Apply the chat template, returning one row per conversation, or one per piece of an oversized conversation.

    Output columns, in addition to `conv_id`:

    - `piece`, `pieces`: the 0-based piece index and the total number of pieces.
    - `n_turns`, `formatted`: the turn count and the formatted text.
    - `n_tokens`: the token count after placeholder expansion.
    - `loss_spans`, `loss_token_spans`: the loss mask as code point offsets and as expanded token offsets.
    - `attachments`: in order, each with its `type`, `uri`, placeholder `start`, and expanded `token_start` and `tokens`.

    Each part is tokenised separately, and consecutive text parts are joined with a newline. File links in plain `text`
    become attachments, except in turns with a trained role. A turn's `text` is used only if it has no parts.

    Turns are ordered by `turn`, nulls last, with ties broken by role and content. Duplicate rows are kept. Null roles,
    texts and arrays are treated as empty, null parts are dropped, and rows with a null `conv_id` form one conversation.
    Texts are never split or truncated. Other columns are ignored, and empty input produces an empty result.
    """
    window = Window.partitionBy(*_PIECE_KEYS)
    turns_df = _with_token_counts(
        _assign_pieces(
            _flatten_turns(_normalise_turns(turns, config), config), config.piece_bytes
        ),
        config,
    )
    turns_df = turns_df.withColumn(
        "place",
        row_number().over(window.orderBy(asc_nulls_last("turn"), "role", "steps")),
    )
    is_trained = col("role").isin(*config.trained_roles).alias("is_trained")
    steps_df = turns_df.select(
        *_PIECE_KEYS, "place", is_trained, posexplode("steps").alias("step", "fragment")
    )
    steps_df = steps_df.select(
        "*", "fragment.*", length("fragment.text").cast("bigint").alias("chars")
    ).drop("fragment")

    running_window = window.orderBy("place", "step").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = {
        size_col: F.sum(size_col).over(running_window) - col(size_col)
        for size_col in ("chars", "tokens")
    }
    steps_df = steps_df.withColumns(
        {"start": offsets["chars"], "token_start": offsets["tokens"]}
    )

    def collect_ordered(condition: Column, value: Column) -> Column:
        return sort_array(
            collect_list(when(condition, struct("start", value.alias("value"))))
        )["value"]

    def build_span(start_col: str, size_col: str) -> Column:
        return struct(
            col(start_col).alias("start"), (col(start_col) + col(size_col)).alias("end")
        )

    kind, has_text = col("kind"), col("chars") > 0
    in_loss_mask = (
        col("is_trained")
        & has_text
        & ((kind == "text") | ((kind == "turn_end") & config.train_turn_end))
    )
    attachment = struct(kind.alias("type"), "uri", "start", "token_start", "tokens")
    return steps_df.groupBy(*_PIECE_KEYS).agg(
        F.max("place").cast("bigint").alias("n_turns"),
        array_join(collect_ordered(has_text, col("text")), "").alias("formatted"),
        collect_ordered(in_loss_mask, build_span("start", "chars")).alias("loss_spans"),
        collect_ordered(in_loss_mask, build_span("token_start", "tokens")).alias(
            "loss_token_spans"
        ),
        collect_ordered(kind.isin(*ATTACHMENT_TYPES), attachment).alias("attachments"),
        F.sum("tokens").alias("n_tokens"),
    )


def _normalise_turns(turns: DataFrame, config: ChatFormat) -> DataFrame:
    """Normalise the input to `conv_id`, `turn`, `role` and `parts`, filling missing part fields with nulls."""
    part_schema = (
        getattr(turns.schema["parts"].dataType, "elementType", None)
        if "parts" in turns.columns
        else None
    )
    fields = (
        [name for name in part_schema.names if name in PART_FIELDS]
        if isinstance(part_schema, StructType)
        else []
    )
    candidates = []
    if fields:
        typed_parts = transform(
            array_compact("parts"), lambda x: part(**{name: x[name] for name in fields})
        )
        candidates.append(when(exists("parts", lambda x: x.isNotNull()), typed_parts))
    if "text" in turns.columns or not fields:
        text_only = array(part(type=lit("text"), text=text_or_empty()))
        is_trained = col("role").isin(*config.trained_roles)
        candidates.append(
            when(is_trained, text_only).otherwise(split_into_parts(text_or_empty()))
        )
    role = text_or_empty("role").alias("role")
    return turns.select(
        "conv_id", "turn", role, coalesce(*candidates, array()).alias("parts")
    )


def _assign_pieces(turns: DataFrame, piece_bytes: int) -> DataFrame:
    """Add `piece` and `pieces`. Oversized conversations are range-partitioned to spread numbering across tasks."""

    def add_step_size(acc: Column, step: Column) -> Column:
        return (
            acc
            + _OVERHEAD_BYTES
            + sum(octet_length(text_or_empty(step[name])) for name in ("text", "uri"))
        )

    size = aggregate("steps", lit(0).cast("bigint"), add_step_size)
    sizes_df = turns.select("conv_id", size.alias("size")).groupBy("conv_id")
    sizes_df = sizes_df.agg(F.sum("size").alias("size"), F.max("size").alias("largest"))
    oversized_df = materialize(sizes_df.where(col("size") > piece_bytes).drop("size"))
    single_piece_cols = {
        "piece": lit(0).cast("bigint"),
        "pieces": lit(1).cast("bigint"),
    }
    if oversized_df.isEmpty():
        return turns.withColumns(single_piece_cols)

    def join_on_conv_id(df: DataFrame, conversations: DataFrame, how: str) -> DataFrame:
        return skew_join(
            df, broadcast_if_small(conversations), "conv_id", how, null_safe=True
        )

    # `copy` only lets a range boundary fall between duplicate rows. Materialize it so task retries see the same values.
    split_df = materialize(
        join_on_conv_id(turns, oversized_df, "inner").withColumn(
            "copy", monotonically_increasing_id()
        )
    )
    split_df = number_rows(
        split_df, ["conv_id"], "number", tie_break=["turn", "role", "steps", "copy"]
    )
    bounds_df = split_df.groupBy("conv_id").agg(
        F.min("number").alias("first"), F.max("number").alias("last")
    )
    turns_per_piece = f"greatest({piece_bytes} div largest, 1)"
    split_df = join_on_conv_id(split_df, materialize(bounds_df), "inner").selectExpr(
        *turns.columns,
        f"(number - first) div {turns_per_piece} AS piece",
        f"(last - first) div {turns_per_piece} + 1 AS pieces",
    )
    return (
        join_on_conv_id(turns, oversized_df, "left_anti")
        .withColumns(single_piece_cols)
        .unionByName(split_df)
    )


def _flatten_turns(turns: DataFrame, config: ChatFormat) -> DataFrame:
    """Replace each turn's `parts` with `steps`, an array of fragments for its markers, role and flattened parts."""
    template = config.template
    flattener = Flattener(config.template, config.expansion)

    def add_separator(step: Column, index: Column) -> Column:
        follows_text = (step["kind"] == "text") & (
            get("content", index - 1)["kind"] == "text"
        )
        return when(
            follows_text, step.withField("text", concat(lit("\n"), step["text"]))
        ).otherwise(step)

    header = array(
        fragment("turn_start", template.turn_start, 1),
        fragment("role", template.escape(col("role"))),
        fragment("role_end", template.role_end, 1),
    )
    steps = concat(
        header,
        transform("content", add_separator),
        array(fragment("turn_end", template.turn_end, 1)),
    )
    content_df = with_column_once(
        turns, "content", transform("parts", lambda x: flattener.visit(x))
    )
    return content_df.select("conv_id", "turn", "role", steps.alias("steps"))


def _with_token_counts(turns: DataFrame, config: ChatFormat) -> DataFrame:
    """Populate `tokens` for text steps. Runs before the shuffle because the Python UDF would lose its ordering."""
    configure_arrow_batch_size(turns.sparkSession)
    definition = read_tokenizer(config.tokenizer_path)
    definition_bc = turns.sparkSession.sparkContext.broadcast(definition)
    is_wordwise = splits_at_words(definition)

    @arrow_udf("array<bigint>")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = WordwiseTokenizer(definition_bc.value, is_wordwise)
        for batch in filter(len, batches):
            texts, offsets = batch.flatten(), batch.offsets.to_numpy()
            counts = [
                np.diff(tokenizer.encode(texts[row_slice])[1])
                for row_slice in row_slices(texts)
            ]
            yield pa.ListArray.from_arrays(offsets - offsets[0], np.concatenate(counts))

    texts = transform("steps", lambda step: when(step["tokens"].isNull(), step["text"]))
    counts_df = with_column_once(turns, "steps", col("steps")).withColumn(
        "counts", count_tokens(texts)
    )
    steps = zip_with(
        "steps",
        "counts",
        lambda step, n: step.withField("tokens", coalesce(step["tokens"], n)),
    )
    return counts_df.withColumn("steps", steps).drop("counts")


class ChatReader:
    """Parses `format_chats` output rows using only the template."""

    def __init__(self, template: ChatTemplate = ChatTemplate()) -> None:
        self._template = template
        self._escaped = re.compile(rf"{template.opener_pattern('+')}\\")
        self._placeholder = re.compile("|".join(map(literally, template.placeholders)))

    def unescape(self, text: str) -> str:
        return self._escaped.sub(r"\1", text) if "\\" in text else text

    def turns(self, row: dict) -> Iterator[tuple[str, str]]:
        """Yield each turn's role and text, replacing attachment placeholders with their URIs."""
        uris = (attachment["uri"] or "" for attachment in row["attachments"])
        for turn in row["formatted"].split(self._template.turn_end)[:-1]:
            role, content = turn.removeprefix(self._template.turn_start).split(
                self._template.role_end
            )
            first, *rest = map(self.unescape, self._placeholder.split(content))
            yield self.unescape(role), first + "".join(
                next(uris) + text for text in rest
            )

    def loss_text(self, row: dict) -> str:
        """Return the unescaped text covered by the loss mask."""
        return "".join(
            self.unescape(row["formatted"][span["start"] : span["end"]])
            for span in row["loss_spans"]
        )


def digest_chats(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute checksums of `format_chats` output, one row per conversation, to verify its turns and loss mask.

    `turns_sha256` hashes every role and text, each followed by a newline. `loss_sha256` hashes the text covered by the
    loss mask. Hashing is sequential, so the pieces of a split conversation stream through a single task in order.
    """
    schema = StructType(
        [formatted_df.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_conversation(
        reader: ChatReader, conv_id: object, pieces: Iterator[dict]
    ) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = np.zeros(5, np.int64)
        for row in pieces:
            turns = [f"{role}\n{text}\n" for role, text in reader.turns(row)]
            loss_text = reader.loss_text(row)
            turns_hash.update("".join(turns).encode())
            loss_hash.update(loss_text.encode())
            totals += (
                len(turns),
                len(loss_text),
                len(row["formatted"]),
                len(row["attachments"]),
                row["n_tokens"],
            )
        counts = zip(
            ("n_turns", "loss_chars", "formatted_chars", "n_attachments", "n_tokens"),
            totals.tolist(),
        )
        return dict(
            counts,
            conv_id=conv_id,
            turns_sha256=turns_hash.hexdigest(),
            loss_sha256=loss_hash.hexdigest(),
        )

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ChatReader(template)
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            digest_conversation(reader, *conversation)
            for conversation in groupby(rows, itemgetter("conv_id"))
        )
        while batch_rows := list(islice(digests, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    configure_arrow_batch_size(formatted_df.sparkSession)
    pieces_df = formatted_df.select(
        *_PIECE_KEYS, "formatted", "loss_spans", "attachments", "n_tokens"
    )
    split_df = (
        pieces_df.where(col("pieces") > 1)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "piece")
    )
    return (
        pieces_df.where(col("pieces") == 1)
        .mapInArrow(digest_partition, schema)
        .union(split_df.mapInArrow(digest_partition, schema))
    )
