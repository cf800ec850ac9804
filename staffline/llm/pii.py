"""Personal data: fixed patterns, and identifiers that only their wording gives away.

E-mail and IP addresses, payment cards and international phone numbers have
fixed forms. They are also the seeds of a bootstrap: the words that stand
before them become lexical patterns, patterns and identifiers form a graph
whose two sides score each other in turns, and the patterns that are sure
enough then find identifiers of other forms, such as local phone numbers.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.session import materialize, new_run_dir

KINDS = ("email", "ip", "card", "phone")
#: Words before an identifier that make its pattern.
CONTEXT_WORDS = 2
#: Rounds in which patterns and identifiers score each other.
ROUNDS = 3
#: A pattern needs this many different seeds.
MIN_SEEDS = 5
MIN_CONFIDENCE = 0.8

_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Only the first digit of a run can start an address, which keeps long numbers linear.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
# Groups may be parted by single blanks; the first alternative is an IBAN whose second group has only letters.
_NUMBERED = re.compile(r"(?<![0-9A-Za-z])(?:[A-Z]{2}[0-9]{2}\x20[A-Z]{4}|\(?[A-Z]{0,4}[0-9])"
                       r"(?:[0-9A-Z().-]|(?<=[0-9A-Z)])\x20(?=\(?[0-9])){4,}")


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of all identifiers of fixed form, sorted."""
    found, free = [], 0
    for m in _AT_DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < m.start():
            free = m.end()
            found.append((start, 0, free))
    if _DIGIT.search(text):
        found += [(*m.span()[:1], 1, m.end()) for m in _IP.finditer(text)
                  if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m[0].split(".")))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(found)


def _context(text: str, start: int) -> str:
    return " ".join(text[max(0, start - 80):start].lower().split()[-CONTEXT_WORDS:])


def _open_candidates(text: str, taken: list) -> list[tuple[int, int]]:
    """Spans with five or more digits outside the fixed ones."""
    if not _DIGIT.search(text):
        return []
    out, free = [], 0
    for start, _, end in [*taken, (len(text), 0, len(text))]:
        if start > free:
            out += [m.span() for m in _NUMBERED.finditer(text, free, start) if len(_DIGIT.findall(m[0])) >= 5]
        free = max(free, end)
    return out


def _mentions(batches):
    for batch in batches:
        rows = []
        for text in batch["text"]:
            fixed = fixed_spans(text)
            rows += [(_context(text, a), text[a:b], KINDS[k]) for a, k, b in fixed]
            rows += [(_context(text, a), text[a:b], None) for a, b in _open_candidates(text, fixed)]
        yield pd.DataFrame(rows, columns=["pattern", "instance", "kind"], dtype=object)


def _sure_patterns(graph: DataFrame, work_dir: str) -> DataFrame:
    """``(pattern, kind, confidence)`` of the patterns that are sure by the seeds in ``graph``.

    A pattern's confidence in a kind is the mean belief of its different
    identifiers; a seed's belief is 1 for its kind, and an open candidate's is
    that of the best pattern before it.
    """
    seeds = graph.filter("kind is not null").groupBy("pattern", "kind").agg(F.count("*").alias("seeds"))
    enough = materialize(seeds.filter(F.col("seeds") >= MIN_SEEDS), f"{work_dir}/seeds")
    # Only what shares a pattern with enough seeds can ever be believed.
    near = materialize(graph.join(enough.select("pattern", F.col("kind").alias("target")), "pattern")
                       .select("pattern", "target", "instance", F.col("kind").alias("own"),
                               (F.col("kind") == F.col("target")).cast("double").alias("seed")), f"{work_dir}/near")
    belief = near.withColumn("belief", F.coalesce("seed", F.lit(0.0)))
    for step in range(ROUNDS):
        scores = materialize(belief.groupBy("pattern", "target").agg(F.avg("belief").alias("confidence")), f"{work_dir}/scores{step}")
        if step < ROUNDS - 1:
            best = near.filter("own is null").join(scores, ["pattern", "target"]).groupBy("instance", "target").agg(
                F.max("confidence").alias("best"))
            belief = near.join(best, ["instance", "target"], "left").withColumn("belief", F.coalesce("seed", "best", F.lit(0.0)))
    # Of several kinds, a pattern announces the surest.
    best = F.min(F.struct(-F.col("confidence"), "target"))
    return materialize(scores.filter(F.col("confidence") >= MIN_CONFIDENCE).groupBy("pattern").agg(best.alias("best")).select(
        "pattern", F.col("best")["target"].alias("kind"), (-F.col("best")["col1"]).alias("confidence")), f"{work_dir}/sure")


def learn_patterns(docs: DataFrame, work_dir: str, text: str = "text") -> DataFrame:
    """``(pattern, kind)``: the patterns that announce personal data.

    What sure patterns announce becomes a seed wherever else it stands, until
    that makes no further pattern sure. Patterns without preceding words don't
    count.
    """
    graph = materialize(
        docs.select(F.coalesce(text, F.lit("")).alias("text")).mapInPandas(_mentions, "pattern string, instance string, kind string")
        .filter("pattern <> ''").distinct(), f"{work_dir}/graph")
    sure = new = _sure_patterns(graph, f"{work_dir}/0")
    step = 0
    while not new.isEmpty():
        step += 1
        announced = graph.filter("kind is null").select("pattern", "instance").join(sure, "pattern").groupBy("instance").agg(
            F.max_by("kind", F.struct("confidence", "kind")).alias("announced"))
        seeded = materialize(graph.join(announced, "instance", "left").select(
            "pattern", "instance", F.coalesce("kind", "announced").alias("kind")), f"{work_dir}/graph{step}")
        new = materialize(_sure_patterns(seeded, f"{work_dir}/{step}").join(sure, "pattern", "left_anti"), f"{work_dir}/new{step}")
        sure = sure.unionByName(new)
    return sure.select("pattern", "kind")


def _possible_spans(text: Column) -> Column:
    """Fixed spans with their kind, and open candidates with the pattern before them."""
    names = ("start", "order", "end", "kind", "pattern")

    @F.pandas_udf("array<struct<start:int,order:int,end:int,kind:string,pattern:string>>")
    def of(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            fixed = fixed_spans(t or "")
            spans = [(a, k, b, KINDS[k], None) for a, k, b in fixed]
            spans += [(a, len(KINDS), b, None, _context(t, a)) for a, b in _open_candidates(t or "", fixed)]
            out.append([dict(zip(names, s)) for s in spans])
        return pd.Series(out, dtype=object)

    return of(text)


def with_spans(docs: DataFrame, patterns: DataFrame, work_dir: str, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of each row of ``docs`` as the struct ``row``, and its personal data as ``found``.

    ``found`` is an array of structs by ``start``, with ``end`` (exclusive, in
    code points) and ``kind``; empty for null. Spans that a learned pattern
    adds have the kind ``<kind>_context``. There can be any number of patterns:
    they are joined to the candidates, and no process holds them all.
    """
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("id"), F.struct(*keep).alias("row"),
                                   _possible_spans(F.col(text)).alias("spans")), f"{work_dir}/spans")
    span = lambda s, kind: F.struct(s["start"].alias("start"), s["order"].alias("order"), s["end"].alias("end"), kind.alias("kind"))
    candidates = rows.select("id", F.explode(F.filter("spans", lambda s: s["kind"].isNull())).alias("s")).withColumn("pattern", F.col("s")["pattern"])
    announced = materialize(candidates.join(patterns, "pattern").groupBy("id").agg(
        F.collect_list(span(F.col("s"), F.concat("kind", F.lit("_context")))).alias("announced")), f"{work_dir}/announced")
    fixed = F.transform(F.filter("spans", lambda s: s["kind"].isNotNull()), lambda s: span(s, s["kind"]))
    return rows.join(announced, "id", "left").select(
        "row", F.when(F.col("announced").isNull(), fixed).otherwise(F.sort_array(F.concat(fixed, "announced"))).alias("found"))


def redact(text: Column, found: Column) -> Column:
    """The text with every span of ``found`` replaced by its kind in brackets; overlapping spans become one. Null stays null."""
    @F.pandas_udf("string")
    def of(texts: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for t, spans in zip(texts, found):
            parts, at = [], 0
            for s in spans if t else ():
                if s["start"] >= at:
                    parts += [t[at:s["start"]], f"[{s['kind'].upper()}]"]
                at = max(at, s["end"])
            out.append("".join([*parts, t[at:]]) if parts else t)
        return pd.Series(out, dtype=object)

    return of(text, found)


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the fixed spans, and all spans."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    work = new_run_dir(spark, "personal-data")
    found = with_spans(docs, learn_patterns(docs, work), work, ["doc_id"]).select("row.doc_id", "found")
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    fixed = F.filter("found", lambda s: s["kind"].isin(*KINDS))
    of_kind = lambda kind: F.filter("found", lambda s: s["kind"] == kind)
    return found.select("doc_id", *[
        F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def redact_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced in ``text``, and ``n_chars`` brought up to date."""
    work = new_run_dir(spark, "redaction")
    found = with_spans(docs, learn_patterns(docs, work), work, docs.columns)
    out = found.select(*[redact(F.col("row")["text"], F.col("found")).alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
