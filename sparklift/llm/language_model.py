"""Scoring texts with a bigram model smoothed by deleted interpolation.

The probability of a word after another mixes three estimates,

    P(w | v) = a * count(v w) / count(v) + b * count(w) / tokens + c / (vocabulary + 1),

and the weights a, b, c depend on how often ``v`` occurs (one set for each power of two). They are
learned by expectation-maximisation: a tenth of the training texts is deleted from the counts, and
the weights are those under which the deleted texts are likeliest given the remaining counts.

Counts of all bigrams outgrow any one machine, so they are never gathered or broadcast. Texts are
stored in blocks of some megabytes. Each block sends its sorted distinct n-gram hashes, dealt into
buckets by their leading bits; each bucket adds up the blocks and answers every block with the
corpus counts of just its n-grams, in the same order. A frequent word costs one entry per block.

Blocks and buckets both grow with the corpus, so a row for each pair of them would make rows grow
with its square. Parcels therefore travel in two hops. Blocks are dealt into about as many lots as
each lot has blocks, and neighbouring buckets form districts in the same way. A block sends one row to
each district; a lot sends one row to each bucket; answers go back by the same way. That makes
about n ** 1.5 rows for n blocks, and each of them gets as much smaller as there are more.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklift.llm.storage import id_and_text, stored
from sparklift.llm.words import hashed_words, mix

HELD_OUT, TRAINING, TUNING = 0, 1, 2
START, END, PAIRING = np.uint64(0x5354415254), np.uint64(0x454E44), np.uint64(0xD1342543DE82EF95)
TOKEN_MARK, KEPT_BITS = np.uint64(1 << 8), ~np.uint64(0xFF)
LEVELS = 64  # context-frequency buckets: one for each power of two
STEPS_PER_OCTAVE, UNSEEN = 4, 400  # estimates are rounded to a quarter octave while weights are learned
ROUNDS = 100


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each token and then of each bigram, and where each text's tokens start.

    A text's tokens are its words and one end. The first token's bigram has the start of the text as its
    other word. Hashes keep 55 bits and a mark for single tokens; the last byte is zero.
    """
    words, at = hashed_words(texts)
    at = at + np.arange(len(at))
    tokens = np.full(at[-1], END)
    is_word = np.ones(len(tokens), bool)
    is_word[at[1:] - 1] = False
    tokens[is_word] = words
    before = np.append(START, tokens[:-1])
    before[at[:-1]] = START
    pairs = mix(before * PAIRING + tokens)
    return np.concatenate([tokens | TOKEN_MARK, pairs & ~TOKEN_MARK]) & KEPT_BITS, at


def squeeze(values: np.ndarray) -> bytes:
    """64-bit numbers by byte position, so that bytes that are mostly zero lie together and compress."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def unsqueeze(packed: bytes | pa.Buffer) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each batch of texts, and one for the tuning texts among them, as compressed Arrow streams."""
    for batch in batches:
        tuning = np.asarray(batch["fold"]) == TUNING
        for is_tuning, chosen in ((False, ~tuning), (True, tuning)):
            if chosen.any():
                part, out = batch.filter(pa.array(chosen)), pa.BufferOutputStream()
                with pa.ipc.new_stream(out, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                    stream.write_batch(part)
                yield pa.RecordBatch.from_pydict({"block": [uuid.uuid4().hex], "tuning": [is_tuning], "texts": [out.getvalue().to_pybytes()]})


def unpack(texts: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(texts.as_buffer()).read_next_batch()


def count_blocks(batches: Iterator[pa.RecordBatch], districts: int, streets: int) -> Iterator[pa.RecordBatch]:
    """Each block's distinct n-grams and how often its training texts have them, by leading bits.

    One row for each district, with a parcel for each of its buckets. Both numbers are powers of two.
    """
    buckets = districts * streets
    shift = np.uint64(64 - (buckets.bit_length() - 1))
    for batch in batches:
        for block, tuning, texts in zip(batch["block"], batch["tuning"], batch["texts"], strict=True):
            rows = unpack(texts)
            ids, at = grams(rows["text"])
            learned = np.repeat(np.asarray(rows["fold"]) != HELD_OUT, np.diff(at))
            ids, place = np.unique(ids, return_inverse=True)
            counts = np.bincount(place, np.tile(learned, 2), len(ids)).astype(np.uint64)
            edges = np.searchsorted(ids, np.arange(buckets, dtype=np.uint64) << shift)
            parts = [slice(a, b) for a, b in zip(edges, [*edges[1:], len(ids)], strict=True)]
            parcels = pa.StructArray.from_arrays(
                [
                    pa.array([squeeze(np.diff(ids[part], prepend=np.uint64(0))) for part in parts], pa.binary()),
                    pa.array([squeeze(counts[part]) for part in parts], pa.binary()),
                ],
                ["grams", "counts"],
            )
            yield pa.RecordBatch.from_pydict(
                {
                    "district": pa.array(range(districts), pa.int32()),
                    "block": [block.as_py()] * districts,
                    "tuning": [tuning.as_py()] * districts,
                    "parcels": pa.ListArray.from_arrays(pa.array(range(0, buckets + 1, streets), pa.int32()), parcels),
                }
            )


def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answer each block with the corpus counts of its n-grams, and how many of those are in tuning texts."""
    for batch in batches:
        for district, street, lots in zip(batch["district"], batch["street"], batch["lots"], strict=True):
            lots = lots.values
            sent = lots.field("sent").flatten()
            parts = [np.cumsum(unsqueeze(x.as_buffer()), dtype=np.uint64) for x in sent.field("grams")]
            counts = np.concatenate([unsqueeze(x.as_buffer()) for x in sent.field("counts")]).astype(np.float64)
            is_tuning = np.asarray(sent.field("tuning"))
            ids, place = np.unique(np.concatenate(parts), return_inverse=True)
            total = np.bincount(place, counts, len(ids)).astype(np.uint64)
            tuned = np.bincount(place, counts * np.repeat(is_tuning, [len(x) for x in parts]), len(ids)).astype(np.uint64)
            places = np.split(place, np.cumsum([len(x) for x in parts])[:-1])
            answers = pa.StructArray.from_arrays(
                [
                    sent.field("block"),
                    pa.array([squeeze(total[x]) for x in places], pa.binary()),
                    pa.array([squeeze(tuned[x]) if t else b"" for x, t in zip(places, is_tuning, strict=True)], pa.binary()),
                ],
                ["block", "total", "tuned"],
            )
            ends = np.cumsum([len(x) for x in lots.field("sent")])
            is_word = (ids & TOKEN_MARK) > 0
            first = np.arange(len(lots)) == 0  # the bucket's own totals stand in one of its rows
            yield pa.RecordBatch.from_pydict(
                {
                    "district": pa.array([district.as_py()] * len(lots), pa.int32()),
                    "street": pa.array([street.as_py()] * len(lots), pa.int32()),
                    "lot": lots.field("lot"),
                    "answers": pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), answers),
                    "vocabulary": np.where(first, np.count_nonzero(total[is_word]), 0),
                    "tokens": np.where(first, total[is_word].sum(), 0).astype(np.int64),
                    "tuning_tokens": np.where(first, tuned[is_word].sum(), 0).astype(np.int64),
                }
            )


def count_over_corpus(blocks: DataFrame) -> DataFrame:
    """Every bucket's answers to each lot of blocks, stored, with the bucket's totals in one of its rows.

    A lot's blocks keep one order, that of their names, also when a lost task runs again.
    """
    bits = max(2, blocks.count().bit_length())
    streets, districts = 1 << bits // 2, 1 << bits - bits // 2
    sent = blocks.mapInArrow(
        partial(count_blocks, districts=districts, streets=streets),
        "district int, block string, tuning boolean, parcels array<struct<grams: binary, counts: binary>>",
    )
    lots = sent.groupBy("district", F.pmod(F.xxhash64("block"), F.lit(districts)).cast("int").alias("lot")).agg(
        F.sort_array(F.collect_list(F.struct("block", "tuning", "parcels"))).alias("members")
    )

    def to_street(street: Column) -> Column:
        return F.transform("members", lambda m: F.struct(m.block.alias("block"), m.tuning.alias("tuning"), m.parcels[street].grams.alias("grams"), m.parcels[street].counts.alias("counts")))

    by_street = F.transform(F.sequence(F.lit(0), F.lit(streets - 1)), to_street)
    buckets = (
        lots.select("district", "lot", F.posexplode(by_street).alias("street", "sent"))
        .groupBy("district", "street")
        .agg(F.collect_list(F.struct("lot", "sent")).alias("lots"))
    )
    answers = "answers array<struct<block: string, total: binary, tuned: binary>>"
    schema = f"district int, street int, lot int, {answers}, vocabulary long, tokens long, tuning_tokens long"
    return stored(buckets.mapInArrow(add_up, schema), "ngram-counts")


def answers_by_block(answers: DataFrame) -> DataFrame:
    """Each block's answers from all buckets, in the order of its n-grams: columns ``block`` and ``answers``."""
    lots = answers.groupBy("district", "lot").agg(F.sort_array(F.collect_list(F.struct("street", "answers"))).alias("streets"))

    def to_block(answer: Column, place: Column) -> Column:
        parts = F.transform("streets", lambda s: F.struct(s.answers[place].total.alias("total"), s.answers[place].tuned.alias("tuned")))
        return F.struct(answer.block.alias("block"), parts.alias("parts"))

    blocks = lots.select("district", F.inline(F.transform(F.col("streets")[0].answers, to_block)))
    districts = F.sort_array(F.collect_list(F.struct("district", "parts")))
    return blocks.groupBy("block").agg(F.flatten(F.transform(districts, lambda d: d.parts)).alias("answers"))


def looked_up(texts: pa.Array, answers: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each token its own count, its bigram's and its context's, and where each text's tokens start."""
    ids, at = grams(texts)
    counts = np.concatenate([unsqueeze(x.as_buffer()) for x in answers])
    word, pair = np.split(counts[np.unique(ids, return_inverse=True)[1]].astype(np.float64), 2)
    context = np.append(0, word[:-1])
    context[at[:-1]] = word[at[1:] - 1]  # as many texts start as end
    return word, pair, context, at


def level(context: np.ndarray) -> np.ndarray:
    """The frequency bucket of a context: 0 if unseen, else one more than the power of two."""
    return np.frexp(context)[1].clip(0, LEVELS - 1)


def share(part: np.ndarray, whole: np.ndarray | float) -> np.ndarray:
    return part / np.maximum(whole, 1)


def tuning_events(batches: Iterator[pa.RecordBatch], tokens: int) -> Iterator[pa.RecordBatch]:
    """How often each combination of rounded estimates occurs in the deleted texts."""

    def rounded(estimate: np.ndarray) -> np.ndarray:
        steps = np.full(len(estimate), UNSEEN)
        seen = estimate > 0
        steps[seen] = np.rint(-STEPS_PER_OCTAVE * np.log2(estimate[seen]))
        return steps

    for batch in batches:
        for texts, answers in zip(batch["texts"], batch["answers"], strict=True):
            rows = unpack(texts)
            total = looked_up(rows["text"], answers.values.field("total"))
            tuned = looked_up(rows["text"], answers.values.field("tuned"))
            word, pair, context = (a - b for a, b in zip(total[:3], tuned[:3], strict=True))
            events = np.stack([level(context), rounded(share(pair, context)), rounded(share(word, tokens))])
            (levels, pairs, words), times = np.unique(events, axis=1, return_counts=True)
            yield pa.RecordBatch.from_pydict({"level": levels, "pair": pairs, "word": words, "times": times})


def learn_weights(events: list, vocabulary: int) -> np.ndarray:
    """The weights of the three estimates for each context frequency, by expectation-maximisation.

    One imagined event for each estimate keeps every weight above zero, so no text is impossible.
    """
    levels, pair, word, times = np.array([tuple(x) for x in events], np.float64).reshape(-1, 4).T
    estimates = np.stack([np.exp2(-pair / STEPS_PER_OCTAVE), np.exp2(-word / STEPS_PER_OCTAVE), np.full(len(pair), 1 / (vocabulary + 1))])
    estimates[0][pair == UNSEEN] = estimates[1][word == UNSEEN] = 0
    levels, weights = levels.astype(int), np.full((3, LEVELS), 1 / 3)
    for _ in range(ROUNDS):
        parts = weights[:, levels] * estimates
        parts *= times / parts.sum(axis=0)
        counts = 1 + np.stack([np.bincount(levels, part, LEVELS) for part in parts])
        weights = counts / counts.sum(axis=0)
    return weights


def score_blocks(batches: Iterator[pa.RecordBatch], tokens: int, vocabulary: int, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts, answers in zip(batch["texts"], batch["answers"], strict=True):
            rows = unpack(texts)
            word, pair, context, at = looked_up(rows["text"], answers.values.field("total"))
            a, b, c = weights[:, level(context)]
            mixed = np.where(context > 0, a, 0) * share(pair, context) + b * share(word, tokens) + c / (vocabulary + 1)
            mixed /= np.where(context > 0, 1, 1 - a)  # after an unseen word only two estimates exist
            base = (word + 0.1) / (tokens + 0.1 * (vocabulary + 1))
            yield pa.RecordBatch.from_pydict(
                {
                    "id": rows["id"],
                    "held_out": np.asarray(rows["fold"]) == HELD_OUT,
                    "n_tokens": np.diff(at),
                    "n_known": np.add.reduceat((word > 0).astype(np.int64), at[:-1]),
                    "base_score": np.add.reduceat(np.log10(base), at[:-1]),
                    "score": np.add.reduceat(np.log10(mixed), at[:-1]),
                }
            )


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of every text under a model learned from the texts that aren't held out.

    Returns ``id_col``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (smoothed single-word model) and ``score``. A null or
    empty text is a lone end. Where ``held_out`` is null, the text is learned from. Repeated rows count
    and are scored each time. Other columns are ignored; an empty table gives an empty result.
    """
    tuned = F.pmod(F.xxhash64(docs[id_col], docs[text_col]), F.lit(10)) == 0
    fold = F.when(held_out, HELD_OUT).when(tuned, TUNING).otherwise(TRAINING)
    rows = id_and_text(docs, id_col, text_col, fold=fold)
    id_type = rows.schema["id"].dataType.simpleString()
    blocks = stored(rows.mapInArrow(pack_blocks, "block string, tuning boolean, texts binary"), "text-blocks")

    answers = count_over_corpus(blocks)
    sums = answers.agg(*(F.coalesce(F.sum(x), F.lit(0)) for x in ("vocabulary", "tokens", "tuning_tokens"))).first()
    vocabulary, tokens, tuning_tokens = map(int, sums)

    met = blocks.join(answers_by_block(answers), "block")
    events = met.where("tuning").select("texts", "answers").mapInArrow(
        partial(tuning_events, tokens=tokens - tuning_tokens), "level long, pair long, word long, times long"
    )
    weights = learn_weights(events.groupBy("level", "pair", "word").agg(F.sum("times")).collect(), vocabulary)

    scores = met.select("texts", "answers").mapInArrow(
        partial(score_blocks, tokens=tokens, vocabulary=vocabulary, weights=weights),
        f"id {id_type}, held_out boolean, n_tokens long, n_known long, base_score double, score double",
    )
    return scores.select(
        F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability; a tenth of the documents, by checksum of the id, is held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 10 == 0)
