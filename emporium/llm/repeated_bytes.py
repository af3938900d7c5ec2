"""Removing byte strings that occur more than once in a collection of texts.

Every window of LENGTH bytes is filed under its anchor, the ANCHOR-byte string
in it with the least hash.  Equal windows have equal anchors at equal places,
and neighbouring windows mostly share theirs, so a text breaks up into
stretches of windows with one anchor each.  Only anchors that occur twice can
hold repeated windows.  If all their stretches read the same, every window
repeats.  Otherwise a suffix sort of the windows brings equal ones together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.minhash import mixed
from emporium.llm.suffix_sort import ByteHashes, sorted_suffixes
from emporium.llm.texts import blocks, documents, release, settled

LENGTH, ANCHOR = 200, 64
SPAN = LENGTH - ANCHOR + 1
GROUP_STRETCHES, BATCH_WINDOWS = 4096, 400_000  # stretches of an anchor sorted together; windows sorted in one go
BLOCK = 1 << 19  # characters hashed at a time
ROW = "doc_id {}, mark binary, start long, windows int"


def stretches(texts: list[bytes]) -> pd.DataFrame:
    """Every stretch: its text's number, start, windows, the anchor's place in it, and hashes of anchor and stretch."""
    lengths = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < LENGTH:
        return pd.DataFrame({k: np.zeros(0, np.int64) for k in ("text", "start", "windows", "lead", "anchor", "body")})
    hashes = ByteHashes(data)
    grams = mixed(hashes.windows(ANCHOR))
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    reach = 1
    while 2 * reach <= SPAN:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    least = np.minimum(least[:len(data) - LENGTH + 1], least[SPAN - reach:])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    ends = np.cumsum(lengths)
    inside = np.zeros(len(anchor) + 1, np.int8)
    long = lengths >= LENGTH
    np.add.at(inside, (ends - lengths)[long], 1)
    np.add.at(inside, (ends - LENGTH + 1)[long], -1)
    valid = np.flatnonzero(np.cumsum(inside[:-1]))
    new = np.append(True, (anchor[valid][1:] != anchor[valid][:-1]) | (np.diff(valid) > 1))
    at = np.flatnonzero(new)
    start, windows = valid[at], np.diff(np.append(at, len(valid)))
    stop = start + windows + LENGTH - 1
    body = hashes.spans(start, stop)
    text = np.searchsorted(ends, start, side="right")
    return pd.DataFrame({"text": text, "start": start - (ends - lengths)[text], "windows": windows,
                         "lead": anchor[start] - start, "anchor": grams[anchor[start]].astype(np.int64), "body": mixed(body ^ windows.astype(np.uint64)).astype(np.int64)})


def all_stretches(docs: DataFrame, kind: str) -> DataFrame:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in blocks(frames, chars=BLOCK):
            found = stretches([t.encode() for t in part["text"]])
            rows = part[["doc_id", "mark"]].iloc[found["text"]].reset_index(drop=True)
            yield pd.concat([rows, found.drop(columns=["text", "lead"])], axis=1)

    return docs.mapInPandas(run, ROW.format(kind) + ", anchor long, body long")


def repeated_windows(frame: pd.DataFrame) -> pd.DataFrame:
    """anchor, body, low and high: the first and last window, counted within their stretch, that stand elsewhere too."""
    copies = frame.groupby(["anchor", "part", "body"], sort=False)["n"].transform("sum").to_numpy()
    first = ~frame.duplicated(["anchor", "part", "body"])
    frame, copies = frame[first].reset_index(drop=True), copies[first]
    texts = frame["bytes"].tolist()
    hashes = ByteHashes(np.frombuffer(b"".join(texts), np.uint8))
    lengths = np.array([len(t) for t in texts], np.int64)
    windows = lengths - LENGTH + 1
    owner = np.repeat(np.arange(len(texts)), windows)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = (np.cumsum(lengths) - lengths)[owner] + offset
    parts = frame["parts"].to_numpy()[owner]
    if (parts > 1).any():
        mine = mixed(hashes.windows(LENGTH)[starts]) % parts.astype(np.uint64) == frame["part"].to_numpy()[owner].astype(np.uint64)
        owner, offset, starts = owner[mine], offset[mine], starts[mine]
    place = frame["lead"].to_numpy()[owner] - offset  # bytes between the window's start and its anchor
    group = frame.groupby(["anchor", "part"], sort=False).ngroup().to_numpy()[owner]
    cells = group.astype(np.int64) * SPAN + place
    order = sorted_suffixes(hashes, starts, cells, LENGTH)
    one, two = order[:-1], order[1:]
    close = np.flatnonzero((cells[one] == cells[two]) & hashes.agree(starts[one], starts[two], LENGTH))
    close = close[hashes.same_bytes(starts[one[close]], starts[two[close]], LENGTH)]
    repeated = copies[owner] > 1
    repeated[one[close]] = repeated[two[close]] = True
    hit = np.flatnonzero(repeated)
    first = np.flatnonzero(np.append(True, owner[hit][1:] != owner[hit][:-1])[:len(hit)])
    last = np.append(first[1:], len(hit))[:len(first)] - 1
    rows = frame[["anchor", "body"]].iloc[owner[hit[first]]].reset_index(drop=True)
    return rows.assign(low=offset[hit[first]], high=offset[hit[last]])


def dealt_out(rows: pd.DataFrame) -> pd.DataFrame:
    """Equal stretches as one row with their number ``n``, for each part of the anchor's windows that they have."""
    rows = rows.assign(n=rows.groupby(["anchor", "body"], sort=False)["anchor"].transform("size"))
    rows = rows.drop_duplicates(["anchor", "body"])
    parts = [[0] if p == 1 else np.unique(mixed(ByteHashes(np.frombuffer(data, np.uint8)).windows(LENGTH)) % np.uint64(p)).astype(int)
             for data, p in zip(rows["bytes"], rows["parts"], strict=True)]
    return rows.assign(part=parts).explode("part").astype({"part": np.int64})


def sorted_groups(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorts the windows of as many whole groups at a time as fit; rows arrive ordered by group."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        held.append(frame)
        if sum(h["bytes"].str.len().sum() - len(h) * (LENGTH - 1) for h in held) >= BATCH_WINDOWS:
            rows = pd.concat(held, ignore_index=True)
            last = (rows["anchor"] == rows["anchor"].iloc[-1]) & (rows["part"] == rows["part"].iloc[-1])
            if not last.all():
                yield repeated_windows(rows[~last].reset_index(drop=True))
            held = [rows[last]]
    if held and len(rows := pd.concat(held, ignore_index=True)):
        yield repeated_windows(rows)


def repeated_ranges(docs: DataFrame, kind: str) -> DataFrame:
    """doc_id, mark, start and stop of byte ranges that repeated windows cover."""
    anchors = all_stretches(docs, kind).groupBy("anchor").agg(
        F.count("*").alias("n"), F.min("body").alias("least"), F.max("body").alias("most")).where("n > 1").select(
        "anchor", F.when(F.col("least") != F.col("most"), F.ceil(F.col("n") / GROUP_STRETCHES)).otherwise(0).alias("parts"))
    hits = settled(all_stretches(docs, kind).join(anchors, "anchor"))
    stop = F.col("start") + F.col("windows") + LENGTH - 1
    whole = hits.where("parts = 0").select("doc_id", "mark", "start", stop.alias("stop"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in blocks(frames, chars=BLOCK):
            texts = [t.encode() for t in part["text"]]
            found = stretches(texts)
            wanted = [{x["start"]: x["parts"] for x in places} for places in part["places"]]
            found["parts"] = [wanted[t].get(s, 0) for t, s in zip(found["text"], found["start"], strict=True)]
            found = found[found["parts"] > 0]
            data = [texts[t][s:s + w + LENGTH - 1] for t, s, w in zip(found["text"], found["start"], found["windows"], strict=True)]
            yield dealt_out(found[["anchor", "body", "lead", "parts"]].assign(bytes=data))

    places = hits.where("parts > 0").groupBy("doc_id", "mark").agg(F.collect_set(F.struct("start", "parts")).alias("places")).select(
        F.struct("doc_id", "mark").alias("_at"), "places")
    dealt = docs.join(places, F.struct("doc_id", "mark") == F.col("_at")).select("text", "places").mapInPandas(
        cut, "anchor long, body long, lead int, parts long, bytes binary, n long, part long")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The windows of a stretch start less than LENGTH apart, so the bytes that any of them cover are one range.
    alike = dealt.repartition(tasks, "anchor", "part").sortWithinPartitions("anchor", "part").mapInPandas(
        sorted_groups, "anchor long, body long, low int, high int").groupBy("anchor", "body").agg(
        F.min("low").alias("low"), F.max("high").alias("high"))
    partly = hits.where("parts > 0").join(alike, ["anchor", "body"]).select(
        "doc_id", "mark", (F.col("start") + F.col("low")).alias("start"), (F.col("start") + F.col("high") + LENGTH).alias("stop"))
    return settled(whole.unionByName(partly).select("doc_id", "mark", F.col("start").cast("int"), F.col("stop").cast("int")))


def without_repeated_bytes(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept (the remaining bytes) for every row of ``docs``.

    Each byte goes that lies in a string of LENGTH bytes which also starts
    somewhere else, in this text or another.  A null text counts as empty,
    and the copies of a repeated row all lose what they share.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.unhex(F.md5(text)).alias("mark"))  # tells texts with one doc_id apart

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in blocks(frames):
            out = []
            for text, ranges in zip(part["text"], part["ranges"], strict=True):
                data, kept, end, spans, removed = text.encode(), [], 0, 0, 0
                for start, stop in sorted((r["start"], r["stop"]) for r in ([] if ranges is None else ranges)):
                    if start > end or not spans:
                        kept.append(data[end:start])
                        spans += 1
                        end = start
                    removed += max(0, stop - end)
                    end = max(end, stop)
                left = b"".join([*kept, data[end:]])
                out.append((len(data), removed, spans, hashlib.sha256(left).hexdigest(), left))
            yield pd.concat([part[["doc_id"]], pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])], axis=1)

    found = repeated_ranges(rows, kind)
    release(docs.sparkSession)
    ranges = found.groupBy("doc_id", "mark").agg(F.collect_set(F.struct("start", "stop")).alias("ranges")).select(
        F.struct("doc_id", "mark").alias("_at"), "ranges")
    return rows.join(ranges, F.struct("doc_id", "mark") == F.col("_at"), "left").select("doc_id", "text", "ranges").mapInPandas(
        run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def documents_without_repeated_bytes(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats, and the checksum of the rest."""
    return without_repeated_bytes(documents(spark, base)).drop("kept")
