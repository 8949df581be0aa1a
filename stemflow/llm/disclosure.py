"""Personal data, and the words that would give it away.

Patterns find e-mail addresses, internet addresses, payment cards and phone
numbers. Removing them is not enough when other words point to the same
person, so the corpus itself tells how much each word near a mention reveals:
the pointwise mutual information between word and entity, as a share of the
information the entity carries. Words above a threshold are generalised,
those that all but name the entity are removed, wherever they occur.
"""

from __future__ import annotations

import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemflow.llm.near_duplicates import near_duplicates
from stemflow.llm.shingles import hashed, mixed
from stemflow.llm.toxicity import words_of
from stemflow.session import work_root

KINDS = ("email", "ip", "card", "phone")
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\x09-\x0D\x20-/:-@\[-`{-~]+")

NEARBY_WORDS = 10        # words on either side that count as the context of a mention
LEAST_CONTEXTS = 3       # different contexts in which a word must meet an entity; near copies of a text add none
GENERALISED_FROM = 0.95  # share of an entity's information from which a word is generalised
REMOVED_FROM = 0.99      # or removed
FILTER_BITS = 23         # words that may matter are preselected by a filter of 2**23 bits (1 MB)

SPAN = "kind string, start long, end long"


def _runs(pattern: str, run: str) -> tuple[re.Pattern, re.Pattern]:
    return re.compile(pattern), re.compile(f"(?<!{run}){pattern}")


_EMAIL, _ADDRESS = _runs(EMAIL, "[A-Za-z0-9._%+-]"), _runs(ADDRESS, "[0-9]")


def _matches(patterns: tuple[re.Pattern, re.Pattern], text: str) -> Iterator[re.Match]:
    """Leftmost matches, none overlapping, in linear time.

    A match can only begin where a run of its first characters does, or right
    after the match before; trying no other place keeps long runs cheap.
    """
    anywhere, at_run = patterns
    found = at_run.search(text)
    while found:
        yield found
        found = anywhere.match(text, found.end()) or at_run.search(text, found.end())


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit fits."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def personal_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of all personal data, by start and then by kind."""
    found = []
    if "@" in text:
        found += [(*m.span(), 0) for m in _matches(_EMAIL, text)]
    found += [(*m.span(), 1) for m in _matches(_ADDRESS, text)
              if all(len(part.lstrip("0")) < 4 and int(part) <= 255 for part in m[0].split("."))]
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((*match.span(), 2))
    if "+" in text:
        found += [(*m.span(), 3) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return [(start, end, KINDS[kind]) for start, end, kind in sorted(found, key=lambda f: (f[0], f[2]))]


def _mentions(text: str, spans: list[tuple[int, int, str]]) -> list[dict]:
    """Each entity mentioned, the words around it, and a mark that equal surroundings in a text share."""
    if not spans:
        return []
    mentions, words = [], hashed(words_of(text))
    starts, ends = map(list, zip(*(m.span() for m in WORD.finditer(text))))
    for start, end, _ in spans:
        before, after = bisect_right(ends, start), bisect_left(starts, end)
        near = np.concatenate([words[max(0, before - NEARBY_WORDS):before], words[after:after + NEARBY_WORDS]])
        terms = np.unique(near).view(np.int64)
        entity = mixed(hashed([text[start:end].lower().encode()])).view(np.int64)
        mentions.append({"entity": int(entity[0]), "terms": terms.tolist(),
                         "context": int(terms.min()) if len(terms) else 0})
    return mentions


def find_personal_data(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Spans found by pattern and the surroundings of each, per row.

    ``text_key`` tells texts apart that share an id; ``text`` is kept where
    something was found.
    """
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])
    mention = pa.struct([("entity", pa.int64()), ("terms", pa.list_(pa.int64())), ("context", pa.int64())])

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, mentions, texts = [], [], []
            for text in batch.column(2):
                text = text.as_py() or ""
                found = personal_spans(text)
                spans.append([dict(zip(("start", "end", "kind"), f)) for f in found])
                mentions.append(_mentions(text, found))
                texts.append(text if found else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(spans, pa.list_(span)),
                 pa.array(mentions, pa.list_(mention)), pa.array(texts, pa.string())],
                names=["id", "text_key", "found", "mentions", "text"])

    return _keyed(docs, id_col, text_col).mapInArrow(
        per_batch, "id long, text_key long, found array<struct<start long, end long, kind string>>, "
                   "mentions array<struct<entity long, terms array<long>, context long>>, text string")


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_key"),
                       F.col(text_col).alias("text"))


def _meetings(found: DataFrame) -> DataFrame:
    """How often each word stands near each entity, and in how many different contexts.

    Near copies of a text count as the one of them with the most contexts.
    """
    texts = found.where("text is not null").select("text_key", "text").dropDuplicates(["text_key"])
    origins = near_duplicates(texts, "text_key").select("text_key", F.col("component_id").alias("origin"))
    return (found.select("text_key", F.explode("mentions").alias("m"))
            .select("text_key", "m.entity", "m.context", F.explode("m.terms").alias("term"))
            .groupBy("text_key", "entity", "term", "context").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("text_key", "entity", "term").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("contexts"))
            .join(origins, "text_key")
            .groupBy("entity", "term", "origin").agg(F.sum("n").alias("n"), F.max("contexts").alias("contexts"))
            .groupBy("entity", "term").agg(F.sum("n").alias("together"), F.sum("contexts").alias("contexts")))


def _preselection(terms: DataFrame) -> Broadcast:
    """Which low bits the terms have. The size is fixed, so it can go to every task; an exact join follows."""
    bit = F.col("term").bitwiseAND((1 << FILTER_BITS) - 1)
    rows = (terms.groupBy(F.floor(bit / 32).alias("at"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 32).cast("int")))
                 .alias("bits")).collect())
    table = np.zeros(1 << FILTER_BITS - 5, dtype=np.uint32)
    for row in rows:
        table[row["at"]] = row["bits"]
    return terms.sparkSession.sparkContext.broadcast(
        np.unpackbits(table.view(np.uint8), bitorder="little").astype(bool) if rows else None)


def _selected(terms: np.ndarray, possible: np.ndarray) -> np.ndarray:
    return np.flatnonzero(possible[(terms & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)])


def revealing_words(docs: DataFrame, found: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Occurrences of words that reveal an entity: ``id``, ``text_key``, ``start``, ``end``, ``kind``."""
    texts = _keyed(docs, id_col, text_col)
    met = _meetings(found).where(F.col("contexts") >= LEAST_CONTEXTS).checkpoint()
    met_terms = _preselection(met)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        possible = met_terms.value
        for batch in batches if possible is not None else ():
            terms = [hashed(words_of(text)) for text in batch.column(0).to_pylist()]
            words = sum(map(len, terms))
            terms = np.concatenate([t[_selected(t, possible)] for t in terms] or [np.empty(0, np.uint64)])
            terms, n = np.unique(terms, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([*terms.view(np.int64).tolist(), None], pa.int64()),
                                              pa.array([*n.tolist(), words], pa.int64())], names=["term", "n"])

    # the row without a term counts all words
    everywhere = (texts.select("text").mapInArrow(counted, "term long, n long")
                  .groupBy("term").agg(F.sum("n").alias("everywhere")).checkpoint())
    mentions = (found.select(F.explode("mentions.entity").alias("entity")).groupBy("entity")
                .agg(F.count(F.lit(1)).alias("mentions")))
    total = everywhere.where("term is null").agg(F.sum("everywhere")).first()[0] or 1
    information = -F.log2(F.col("mentions") / F.lit(float(total)))
    revealed = 1 + F.log2(F.least(F.lit(1.0), F.col("together") / F.col("everywhere"))) / information
    strongest = (met.join(everywhere, "term").join(mentions, "entity").groupBy("term")
                 .agg(F.max(revealed).alias("revealed")).where(F.col("revealed") >= GENERALISED_FROM).checkpoint())
    strong_terms = _preselection(strongest)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        possible = strong_terms.value
        for batch in batches if possible is not None else ():
            out = []
            for key, text_key, text in zip(*(c.to_pylist() for c in batch.columns)):
                terms = hashed(words_of(text))
                hits = _selected(terms, possible)
                if len(hits):
                    places = [m.span() for m in WORD.finditer(text)]
                    out += [(key, text_key, int(terms[i].view(np.int64)), *places[i]) for i in hits]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)],
                                                 names=["id", "text_key", "term", "start", "end"])

    hits = texts.mapInArrow(placed, "id long, text_key long, term long, start long, end long")
    kind = F.when(F.col("revealed") >= REMOVED_FROM, "removed").otherwise("generalised")
    return hits.join(strongest, "term").select("id", "text_key", "start", "end", kind.alias("kind"))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``text_key``, ``found`` and ``spans``.

    ``found`` lists the spans matched by pattern, ``spans`` these and the
    revealing words outside them, both by start and then by kind. Positions
    count code points, ends are exclusive.

    Null and empty texts have no spans. Repeated rows get equal results. Other
    columns are ignored, whatever their names; an empty table gives an empty
    result.
    """
    work_root(docs.sparkSession)
    found = find_personal_data(docs, id_col, text_col).checkpoint()
    words = (revealing_words(docs, found, id_col, text_col).distinct().groupBy("id", "text_key")
             .agg(F.collect_list(F.struct("start", "end", "kind")).alias("revealing")))
    apart = F.filter("revealing", lambda w: ~F.exists(
        "found", lambda f: (f["start"] < w["end"]) & (w["start"] < f["end"])))
    order = F.array(*map(F.lit, (*KINDS, "generalised", "removed")))
    ordered = F.array_sort(F.concat("found", F.coalesce(apart, F.array())), lambda a, b: _compared(a, b, order))
    return (found.join(words.withColumnRenamed("id", "at").withColumnRenamed("text_key", "key"),
                       F.col("id").eqNullSafe(F.col("at")) & (F.col("text_key") == F.col("key")), "left")
            .select(F.col("id").alias(id_col), "text_key", "found", ordered.alias("spans")))


def _compared(a: Column, b: Column, order: Column) -> Column:
    first = F.when(a["start"] != b["start"], F.signum(a["start"] - b["start"]))
    return F.coalesce(first, F.signum(F.array_position(order, a["kind"])
                                      - F.array_position(order, b["kind"]))).cast("int")


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def sanitised(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with personal data replaced in ``text_col``; nothing else changes.

    A span gives way to its kind in square brackets, a generalised word to
    what kind of word it is, a removed word to nothing; spans that overlap are
    replaced as one.
    """
    names = docs.columns
    at = names.index(text_col)
    own_id, own_key, own_spans = (f"{name}_{uuid.uuid4().hex}" for name in ("id", "key", "spans"))
    spans = (personal_data(docs, id_col, text_col).where(F.size("spans") > 0)
             .select(F.col(id_col).cast("long").alias(own_id), F.col("text_key").alias(own_key),
                     F.col("spans").alias(own_spans)).dropDuplicates([own_id, own_key]))
    joined = docs.join(spans, F.col(id_col).cast("long").eqNullSafe(F.col(own_id))
                       & (F.xxhash64(text_col) == F.col(own_key)), "left").select(*names, own_spans)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, found = batch.columns
            columns[at] = pa.array([replaced(text.as_py(), spans.as_py()) if spans.is_valid else text.as_py()
                                    for text, spans in zip(columns[at], found)], columns[at].type)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return joined.mapInArrow(per_batch, docs.schema)


def broader_term(word: str) -> str:
    """What kind of word it is."""
    if any(map(str.isdigit, word)):
        return "number"
    return "name" if word[:1].isupper() else "word"


def replaced(text: str, spans: list[dict]) -> str:
    """The text with each span, given in order, replaced by what may stand in its place."""
    out, done = [], 0
    for span in spans:
        if span["start"] >= done:
            kind, word = span["kind"], text[span["start"]:span["end"]]
            out += [text[done:span["start"]], "" if kind == "removed" else
                    f"[{broader_term(word) if kind == 'generalised' else kind}]"]
        done = max(done, span["end"])
    return "".join([*out, text[done:]])
