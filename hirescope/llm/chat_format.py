"""Format conversations for training, with shared openings stored once.

Conversations that begin with the same turns share these turns as a path of a
prefix tree.  The tree is written as one token stream, depth first: each
distinct opening appears once, followed by everything that continues it.  A
turn carries the position ids that it has in its conversations, and the stream
intervals of its ancestors, which are all that its tokens may attend to besides
themselves.

The tree is never held in one place.  A node is the hash of all turns up to its
own; sorting conversations by their node paths gives the depth-first order, and
running totals over that order give the places in the stream.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.io import ship_package, stored
from hirescope.operators.ordering import global_rank, running_total

#: Split pattern that belongs to the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape(text: str) -> str:
    """Put one more backslash between ``<`` and ``|``, so that no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """Like ``escape``, and on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def formatted_turn(role: str, text: str) -> tuple[str, str, str]:
    """Header, escaped text and footer of one turn."""
    return f"{START}{escape_role(role)}\n", escape(text), f"{END}\n"


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    found = re.findall(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + r"\n", formatted, re.DOTALL)
    return [(unescape_role(role), unescape(text)) for role, text in found]


def vocabulary_ranks(path: str | None = None) -> bytes:
    """Rank file of the byte-level vocabulary; ``path`` defaults to the one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def encoder(ranks: bytes):
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def _tokenize(ranks: bytes):
    """Tokens of each turn, and which of them are trained on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(ranks)
        for batch in batches:
            tokens, begin, end = [], [], []
            for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True):
                head, body, foot = (coder.encode_ordinary(part) for part in formatted_turn(role, text))
                tokens.append(head + body + foot)
                trained = role == TRAINED_ROLE
                begin.append(len(head) if trained else 0)
                end.append(len(head) + len(body) if trained else 0)
            kept = [batch.column(n) for n in ("node", "conv_rank", "depth")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(tokens, pa.list_(pa.int32())), pa.array(begin, pa.int32()), pa.array(end, pa.int32())],
                ["node", "conv_rank", "depth", "tokens", "loss_begin", "loss_end"],
            )

    return run


def format_conversations(
    spark: SparkSession, turns: DataFrame, vocabulary_path: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Merge conversations into one depth-first token stream.

    ``turns`` has conv_id, turn, role and text (any other columns are ignored).
    Turns are taken in order of ``turn``, then role and text; repeated rows are
    repeated turns.  Null roles and texts count as empty.

    Returns two tables.  The stream, one row per distinct opening: stream_start,
    tokens, loss_begin and loss_end (tokens of the turn that are trained on),
    position_start (position id of its first token) and ancestors (stream
    intervals that its tokens attend to).  And the index, one row per turn of
    each conversation: conv_id, depth, stream_start.
    """
    ship_package(spark)
    clean = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    hashed = clean.withColumn("depth", F.row_number().over(order))
    lanes = []
    for seed in (1, 2):
        h = F.xxhash64(F.lit(seed), "depth", "role", "text")
        lanes += [h.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(h, 32)]
    # sums of 32-bit parts cannot overflow, and each depends on all turns so far and their order
    sums = [F.sum(lane).over(Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)) for lane in lanes]
    path_turns = stored(
        hashed.withColumn("node", F.unhex(F.md5(F.concat_ws(",", "depth", *sums).cast("binary")))), "chat_turns"
    )
    paths = path_turns.groupBy("conv_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("depth", "node"))), lambda x: x["node"]).alias("path")
    )
    ranked = global_rank(paths, ["path", "conv_id"], "conv_rank").select("conv_id", "conv_rank")
    visits = path_turns.join(ranked, "conv_id")
    nodes = (
        visits.groupBy("node").agg(F.min(F.struct("conv_rank", "depth", "role", "text")).alias("first"))
        .select("node", "first.*")
    )
    tokens = nodes.mapInArrow(
        _tokenize(vocabulary_ranks(vocabulary_path)),
        "node binary, conv_rank long, depth int, tokens array<int>, loss_begin int, loss_end int",
    )
    placed = stored(running_total(tokens, ["conv_rank", "depth"], F.size("tokens"), "stream_start"), "chat_stream")
    places = placed.select("node", "stream_start", F.size("tokens").alias("n_tokens"))
    index = stored(
        visits.select("conv_id", "conv_rank", "depth", "node").join(places, "node"), "chat_index"
    )
    # the conversation that first shows a node knows all its ancestors
    owned = placed.select(F.col("conv_rank").alias("owner")).distinct()
    intervals = (
        index.join(owned, F.col("conv_rank") == F.col("owner"), "left_semi")
        .groupBy("conv_rank")
        .agg(F.sort_array(F.collect_list(F.struct("stream_start", (F.col("stream_start") + F.col("n_tokens")).alias("stream_end")))).alias("spans"))
    )
    ancestors = F.filter("spans", lambda s: s["stream_end"] <= F.col("stream_start"))
    stream = (
        placed.join(intervals, "conv_rank")
        .withColumn("ancestors", ancestors)
        .withColumn(
            "position_start",
            F.aggregate("ancestors", F.lit(0).cast("long"), lambda n, s: n + s["stream_end"] - s["stream_start"]),
        )
        .select("stream_start", "tokens", "loss_begin", "loss_end", "position_start", "ancestors")
    )
    return stream, index.select("conv_id", "depth", "stream_start")


def _read_back(ranks: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(ranks)
        for batch in batches:
            rows = []
            for conv_id, pieces in zip(batch.column("conv_id").to_pylist(), batch.column("pieces").to_pylist(), strict=True):
                formatted = b"".join(coder.decode_bytes(p["tokens"]) for p in pieces).decode()
                trained = "".join(
                    unescape(coder.decode_bytes(p["tokens"][p["loss_begin"] : p["loss_end"]]).decode()) for p in pieces
                )
                turns = parse_turns(formatted)
                digest = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode())
                rows.append((conv_id, len(turns), digest.hexdigest(), len(trained), hashlib.sha256(trained.encode()).hexdigest(), len(formatted)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            columns = list(zip(*rows, strict=True)) or [[]] * len(names)
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return run


def conversation_digests(
    spark: SparkSession, turns: DataFrame, vocabulary_path: str | None = None
) -> DataFrame:
    """Format conversations and read each back from the token stream.

    Returns one row per conversation: conv_id, n_turns, turns_sha256 (roles and
    texts), loss_chars and loss_sha256 (all text that is trained on) and
    formatted_chars.
    """
    stream, index = format_conversations(spark, turns, vocabulary_path)
    pieces = (
        index.join(stream.select("stream_start", "tokens", "loss_begin", "loss_end"), "stream_start")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("depth", "loss_begin", "loss_end", "tokens"))).alias("pieces"))
    )
    return pieces.mapInArrow(
        _read_back(vocabulary_ranks(vocabulary_path)),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
