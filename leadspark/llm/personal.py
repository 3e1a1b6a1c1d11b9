"""Personal data: known formats, and identifiers found by the company they keep.

E-mail addresses, network addresses, card and phone numbers are seeds.  They
induce two kinds of patterns: the word before them, and their own form with
letters and digits evened out.  Patterns that mostly produce known identifiers
are trusted, identifiers in trusted patterns become known, and both are scored
again until nothing new is found.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import BLANKS, read, stored
from .text_columns import let

#: Kinds in the order that spans starting at one place have.  Matches begin after a character that cannot
#: belong to them or right after the last match, which keeps the search linear in long words.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(FORMATS)
SMALL_PARTS = r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.|$))+$"
#: Neighbouring words that all hold a digit or an @.
MARKED = rf"(?=[^0-9@\x20\x09-\x0D]*+[0-9@])[^\x20\x09-\x0D]++"
PHRASES = rf"(?<![^\x20\x09-\x0D]){MARKED}(?:\x20{MARKED})*+"
#: Words that an identifier may have.
WORDS = 3
#: Signs around an identifier that are not its own.
EDGES = ".,;:!?\"'<>[]{}*#$%&|="
#: Contexts up to this number are sent to every task that counts words.
BROADCAST_ROWS = 200_000
ROUNDS = 5


def _total(sizes: Column) -> Column:
    return F.aggregate(sizes, F.lit(0), lambda total, size: total + size)


def _running(sizes: Column) -> Column:
    """Sums up to and including each item, by way of sums over blocks of about sqrt(n) items."""
    def summed(sizes: Column) -> Column:
        step = F.ceil(F.sqrt(F.size(sizes))).cast("int")
        sums = F.transform(F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / step).cast("int")),
                           lambda k: _total(F.slice(sizes, k * step + 1, step)))
        return let(sums, lambda sums: F.transform(sizes, lambda _, i: let(F.floor(i / step).cast("int"), lambda k: _total(
            F.slice(sums, F.lit(1), k)) + _total(F.slice(sizes, k * step + 1, i % step + 1)))))

    return let(sizes, summed)


def matches(text: Column, pattern: str) -> Column:
    """Each match of ``pattern``: ``start``, ``end`` (code points), ``value`` and the text ``before``, back to the last one."""
    def placed(found: Column) -> Column:
        return let(F.split(text, pattern, -1), lambda gaps: let(
            _running(F.transform(found, lambda value, i: F.char_length(F.get(gaps, i)) + F.char_length(value))),
            lambda ends: F.transform(found, lambda value, i: F.struct(
                (F.get(ends, i) - F.char_length(value)).alias("start"), F.get(ends, i).alias("end"),
                value.alias("value"), F.right(F.get(gaps, i), F.lit(100)).alias("before")))))

    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
               lambda found: F.when(F.size(found) == 0, none).otherwise(placed(found)))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _luhn(digits: Column) -> Column:
    """Whether a digit string passes the checksum of card numbers."""
    each = F.transform(F.sequence(F.lit(1), F.char_length(digits)), lambda k: let(
        F.substr(digits, -k, F.lit(1)).cast("int") * F.when(k % 2 == 0, 2).otherwise(1), lambda x: F.when(x > 9, x - 9).otherwise(x)))
    return _total(each) % 10 == 0


def passes(kind: str, value: Column) -> Column:
    """Whether a match of the kind's format is a valid identifier."""
    size = F.char_length(_digits(value))
    if kind == "ip":
        return value.rlike(SMALL_PARTS)
    if kind == "card":
        return F.when(size.between(14, 19), _luhn(_digits(value))).otherwise(False)
    return size.between(10, 15) if kind == "phone" else F.lit(True)


def known_spans(text: Column) -> Column:
    """Valid identifiers of all known formats: ``start``, ``kind`` (place in KINDS) and ``end``, in order."""
    def of(k: int, kind: str) -> Column:
        found = matches(text, FORMATS[kind])
        if kind in ("email", "phone"):
            found = F.when(F.contains(text, F.lit("@" if kind == "email" else "+")), found)
        return F.transform(F.filter(F.coalesce(found, F.array()), lambda m: passes(kind, m["value"])),
                           lambda m: F.struct(m["start"].alias("start"), F.lit(k).alias("kind"), m["end"].alias("end")))

    return F.array_sort(F.concat(*(of(k, kind) for k, kind in enumerate(KINDS))))


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits, and empty strings where other signs begin or end the text."""
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def _form(value: Column) -> Column:
    """Letters as one ``a``; up to three digits as one ``9``, longer numbers with all digits."""
    plain = F.regexp_replace(F.regexp_replace(value, r"\p{L}+", "a"), "[0-9]", "9")
    return F.regexp_replace(plain, "(?<!9)9{1,3}(?!9)", "9")


def _occurrences(marked: DataFrame) -> DataFrame:
    """Runs of up to WORDS words of each phrase, with their form, the word before and the kind they are valid for."""
    phrases = marked.select("uid", F.explode("phrases").alias("phrase")).select(
        "uid", "phrase.start", "phrase.before", F.split("phrase.value", " ").alias("words"))
    ends = _running(F.transform("words", lambda w: F.char_length(w) + 1))
    runs = phrases.select("uid", F.explode(let(ends, lambda ends: F.flatten(F.transform("words", lambda word, at: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(WORDS), F.size("words") - at)), lambda n: F.struct(
            (F.col("start") + F.get(ends, at) - F.char_length(word) - 1).alias("start"),
            F.when(at == 0, F.col("before")).otherwise(F.get("words", at - 1)).alias("before"),
            F.array_join(F.slice("words", at + 1, n), " ").alias("text"))))))).alias("run")).select("uid", "run.*")
    value, left = F.btrim("text", F.lit(EDGES)), F.char_length("text") - F.char_length(F.ltrim("text", F.lit(EDGES)))
    found = runs.select("uid", (F.col("start") + left).alias("start"), value.alias("value"),
                        F.try_element_at(F.filter(_words(F.col("before")), lambda w: w != ""), F.lit(-1)).alias("context"))
    found = found.where(F.contains("value", F.lit("@")) | (F.char_length(_digits(F.col("value"))) >= 5))
    whole = {kind: F.col("value").rlike(f"^(?:{FORMATS[kind]})$") for kind in KINDS}
    kind = F.coalesce(*(F.when(whole[kind] & passes(kind, F.col("value")), F.lit(k)) for k, kind in enumerate(KINDS)))
    refuted = whole["ip"] | (whole["card"] & F.char_length(_digits(F.col("value"))).between(14, 19))
    return found.select("*", (F.col("start") + F.char_length("value")).alias("end"), _form(F.col("value")).alias("form"),
                        kind.alias("kind"), (kind.isNull() & refuted).alias("refuted"))


def _context_totals(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """How often each context word occurs at all, whatever follows it."""
    if contexts.count() <= BROADCAST_ROWS:
        contexts = F.broadcast(contexts)
    return (docs.select(F.explode(_words(F.col("text"))).alias("pattern")).join(contexts, "pattern")
            .groupBy("pattern").agg(F.count("*").alias("total")))


def learn_identifiers(docs: DataFrame, found: DataFrame, support: int, trust: float) -> DataFrame:
    """``value`` and ``kind`` of all identifiers in trusted patterns.

    Patterns and identifiers score each other.  A pattern's confidence in a
    kind is the score of its distinct identifiers of that kind over all that
    it produces: all words after a context, all identifiers of a form.  An
    identifier's score is the chance that any of its trusted patterns is right.
    """
    edges = stored(found.groupBy("value", "kind", "refuted", "form", "context").agg(F.lit(1).alias("one")).select(
        "value", "kind", "refuted", F.explode(F.array(
            F.struct(F.lit("form").alias("side"), F.col("form").alias("pattern")),
            F.struct(F.lit("context").alias("side"), F.col("context").alias("pattern")))).alias("p"))
        .select("value", "kind", "refuted", "p.*").where("pattern is not null").distinct(), "identifier-patterns")
    forms = edges.where("side = 'form'").groupBy("side", "pattern").agg(F.count("*").alias("total"))
    # Later rounds may trust a context that has few seeds, so every word before an unknown identifier counts too.
    counted = _context_totals(docs, edges.where("side = 'context'").select("pattern").distinct())
    totals = stored(forms.union(counted.select(F.lit("context"), "pattern", "total")), "pattern-totals")
    scores = edges.where("kind is not null").select("value", "kind", F.lit(1.0).alias("score")).distinct()
    open_, known = edges.where("kind is null and not refuted").select("value", "side", "pattern"), -1
    for _ in range(ROUNDS):
        patterns = stored(edges.select("value", "side", "pattern").join(scores, "value").groupBy("side", "pattern", "kind").agg(
            F.count("*").alias("n"), F.sum("score").alias("score")).where(F.col("n") >= support)
            .join(totals, ["side", "pattern"]).withColumn("confidence", F.col("score") / (F.col("total") + 1))
            .where(F.col("confidence") >= trust), "patterns")
        new = open_.join(patterns, ["side", "pattern"]).groupBy("value", "kind").agg(
            (1 - F.exp(F.sum(F.log(1 - F.col("confidence"))))).alias("score")).groupBy("value").agg(
            F.max(F.struct("score", "kind")).alias("best")).select("value", "best.kind", "best.score")
        new = stored(new, "new-identifiers")
        before, known = known, new.count()
        if known in (0, before):
            break
        scores = edges.where("kind is not null").select("value", "kind", F.lit(1.0).alias("score")).distinct().union(new)
    trusted = patterns.where("side = 'form'").select(F.col("pattern"), "kind")
    valid = edges.where("side = 'form' and kind is not null").join(trusted, ["pattern", "kind"]).select("value", "kind")
    return valid.union(new.select("value", "kind")).distinct()


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    name = lambda kind: F.get(F.array(*map(F.lit, KINDS)), kind)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s["kind"]), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, support: int = 5, trust: float = 0.7) -> DataFrame:
    """Spans of personal data in every row of ``docs``.

    Returns ``doc_id``, ``base`` (valid identifiers of known formats) and
    ``spans`` (these and the learned ones), arrays of ``start kind end`` in
    code points, in order.  A pattern needs ``support`` distinct identifiers
    and a confidence of ``trust``.  Learned spans never overlap known ones; of
    overlapping learned spans the first and longest stays.  Null texts count
    as empty, repeated rows each return their own, and other columns are
    ignored.
    """
    text = F.coalesce("text", F.lit(""))
    marked = stored(docs.select(F.monotonically_increasing_id().alias("uid"), "doc_id", known_spans(text).alias("base"),
                                matches(text, PHRASES).alias("phrases")), "marked-texts")
    found = stored(_occurrences(marked), "identifiers")
    learned = learn_identifiers(docs.select("text"), found, support, trust)
    base = marked.select("uid", F.explode("base").alias("b")).select("uid", "b.*", F.lit(True).alias("known"))
    spans = found.select("uid", "start", "end", "value").join(learned, "value").select(
        "uid", "start", "kind", "end", F.lit(False).alias("known")).union(base)
    upward = Window.partitionBy("uid").orderBy("start", F.desc("known"), F.desc("end"), "kind")
    downward = Window.partitionBy("uid").orderBy(F.desc("start"), F.desc("known"))
    free = (spans.withColumn("reached", F.max(F.when(F.col("known"), F.col("end"))).over(upward.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("ahead", F.min(F.when(F.col("known"), F.col("start"))).over(downward.rowsBetween(Window.unboundedPreceding, 0)))
            .where(~F.col("known") & (F.coalesce("reached", F.lit(0)) <= F.col("start")) & (F.coalesce("ahead", "end") >= F.col("end")))
            .withColumn("taken", F.max("end").over(upward.rowsBetween(Window.unboundedPreceding, -1)))
            .where(F.coalesce("taken", F.lit(0)) <= F.col("start")))
    added = free.groupBy("uid").agg(F.collect_list(F.struct("start", "kind", "end")).alias("added"))
    return marked.select("uid", "doc_id", "base").join(added, "uid", "left").select(
        "doc_id", "base", F.when(F.col("added").isNull(), F.col("base")).otherwise(
            F.array_sort(F.concat("base", "added"))).alias("spans"))


def document_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts of known formats, a digest of their spans, and all spans."""
    found = find_personal_data(read(spark, folder, "documents").select("doc_id", "text"))
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)),
                        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
