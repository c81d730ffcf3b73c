"""Secrets in texts: known forms, and strings too random to be anything else.

Everything here is a column expression. Three forms are found by pattern:
values assigned to a name such as ``password``, access ids and long
hexadecimal numbers. Other strings of ``TESTED_LENGTH`` or more characters are
tested for randomness. Their characters imply an encoding; under it, a random
key uses all symbols evenly (chi-squared test), changes between the halves of
the alphabet as often as a coin (runs test) and has no link between neighbours
(serial correlation). Letters stand in the order of how common they are, so
that words, unlike keys, keep to one half of the alphabet.

Each test gives the chance that a random string looks as uneven, and the least
of the three, corrected for their number, judges the string. For random strings
this chance takes all values equally often, while words and names rarely reach
high ones. So the strings with the highest chances tell how many random ones a
corpus holds. For each encoding and length, the least chance that counts as
random is set such that, by this estimate, at most the share ``FALSE_FINDS`` of
the strings found are ordinary ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.aside import brought_back, set_aside
from tripmart.llm.workspace import Workspace

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGNED_LENGTH = 8
ACCESS = r"AKIA[A-Z0-9]+"
ACCESS_LENGTH = 16
# The same matches as of all runs of hexadecimal digits, without the short ones.
HEX = r"[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex")

TESTED_LENGTH = 16
# Strings with a letter; digits alone are numbers.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{%d,}" % TESTED_LENGTH
# Letters from common to rare in European languages, and capitals the other way round.
LOWER, DIGITS = "etaoinsrhldcumfpgwybvkxjqz", "0123456789"
UPPER = LOWER.upper()[::-1]
# Encodings from narrow to wide: a pattern that the whole string fits, and the alphabet in order.
ENCODINGS = (
    (r"^[a-z]+$", LOWER),
    (r"^[A-Z]+$", UPPER),
    (r"^[0-9a-f]+$", DIGITS + "abcdef"),
    (r"^[0-9A-F]+$", DIGITS + "ABCDEF"),
    (r"^[A-Z2-7]+$", UPPER + "234567"),
    (r"^[a-z0-9]+$", LOWER + DIGITS),
    (r"^[A-Z0-9]+$", DIGITS + UPPER),
    (r"^[A-Za-z]+$", LOWER + UPPER),
    (r"^[A-Za-z0-9]+$", LOWER + UPPER + DIGITS),
    (r"^[A-Za-z0-9+/]+$", LOWER + UPPER + DIGITS + "+/"),
    (r"^[A-Za-z0-9_-]+$", LOWER + UPPER + DIGITS + "-_"),
    (r"^.+$", LOWER + UPPER + DIGITS + "+/-_"),
)
# The first encodings are those of words, where a single string that looks random proves little.
WORD_ENCODINGS = 2
# Symbols are counted in cells that a random string fills with about so many.
PER_CELL = 5
# Chances in percent: random strings below the first are missed, those from the second on are counted to estimate all.
LEAST_CHANCE, SURE_CHANCE = 5, 80
FALSE_FINDS = 0.2


def _spans(text: Column, pattern: str, kind: str, group: int = 0, least: int = 0) -> Column:
    """Spans of all matches, in code points, whose group has at least so many characters.

    The texts between the matches and the matches alternate, so their lengths
    add up to the places.
    """
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    steps = F.arrays_zip(between.alias("gap"), found.alias("hit"), judged.alias("judged"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(state: Column, step: Column) -> Column:
        first = (state["at"] + F.length(step["gap"])).cast("int")
        end = (first + F.length(step["hit"])).cast("int")
        span = F.struct(F.lit(kind).alias("kind"), first.alias("start"), end.alias("end"), step["judged"].alias("text"))
        spans = F.when(F.length(step["judged"]) >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(F.coalesce(end, state["at"]).alias("at"), spans.alias("spans"))

    return F.aggregate(steps, start, add, lambda state: state["spans"])


SPANS = "array<struct<kind: string, start: int, end: int, text: string>>"


def _tail(z: Column) -> Column:
    """Chance that a normal value lies further from 0 than ``z``, by a logistic curve."""
    z = F.least(F.abs(z), F.lit(8.0))
    return F.lit(2.0) / (1 + F.exp(1.5976 * z + 0.070565 * z * z * z))


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _encoding(text: Column) -> Column:
    """Place in ``ENCODINGS`` of the first that the text fits."""
    out = F.lit(len(ENCODINGS) - 1)
    for k in reversed(range(len(ENCODINGS) - 1)):
        out = F.when(text.rlike(ENCODINGS[k][0]), F.lit(k)).otherwise(out)
    return out


def _chance(text: Column, encoding: Column) -> Column:
    """Chance that a random string of the encoding looks as uneven as this one."""
    alphabet = F.element_at(F.array(*[F.lit(letters) for _, letters in ENCODINGS]), encoding + 1)

    def places(letters: Column) -> Column:
        numbers = F.transform(F.split(text, ""), lambda letter: F.instr(letters, letter) - 1)
        return F.struct(numbers.alias("x"), F.length(letters).alias("size"))

    return _named(_named(alphabet, places), lambda s: _tests(s["x"], s["size"]))


def _unevenness(x: Column, size: Column) -> Column:
    """Chi-squared test over cells of neighbouring symbols, as a normal value (Wilson and Hilferty's cube root)."""
    n = F.size(x)
    cells = F.least(size, F.greatest(F.lit(2), F.floor(n / PER_CELL).cast("int")))

    def over(cells: Column) -> Column:
        filled = F.transform(x, lambda v: F.floor(v * cells / size))

        def distance(filled: Column) -> Column:
            def add(total: Column, k: Column) -> Column:
                expected = (F.ceil((k + 1) * size / cells) - F.ceil(k * size / cells)) * n / size
                return total + F.pow(F.size(F.filter(filled, lambda v: v == k)) - expected, F.lit(2.0)) / expected

            return F.aggregate(F.sequence(F.lit(0), cells - 1), F.lit(0.0), add)

        spread = 2 / (9.0 * (cells - 1))
        return (F.pow(_named(filled, distance) / (cells - 1), F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread)

    return _named(cells, over)


def _tests(x: Column, size: Column) -> Column:
    n = F.size(x).cast("double")
    zero = F.lit(0.0)
    total = lambda values: F.aggregate(values, zero, lambda a, v: a + v)
    upper = lambda v: v * 2 >= size
    even = _named(_unevenness(x, size), lambda z: F.when(z > 0, _tail(z) / 2).otherwise(1 - _tail(z) / 2))

    high = total(F.transform(x, lambda v: upper(v).cast("double")))
    follow = F.zip_with(F.slice(x, F.lit(1), F.size(x) - 1), F.slice(x, F.lit(2), F.size(x) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    changes = total(F.transform(follow, lambda p: (upper(p["a"]) != upper(p["b"])).cast("double")))

    def runs(s: Column) -> Column:
        mixed = 2 * s["high"] * (n - s["high"])
        spread = F.greatest(mixed * (mixed - n) / (n * n * (n - 1)), F.lit(1e-9))
        # All in one half: no run ends, which a random string hardly ever does.
        return F.when(mixed > 0, _tail((s["changes"] - mixed / n) / F.sqrt(spread))).otherwise(0.0)

    middle = (size - 1) / 2
    product = total(F.transform(follow, lambda p: (p["a"] - middle) * (p["b"] - middle)))
    own = F.greatest(total(F.transform(x, lambda v: (v - middle) * (v - middle))), F.lit(1e-9))
    least = F.least(even, _named(F.struct(high.alias("high"), changes.alias("changes")), runs), _tail(product / own * F.sqrt(n)))
    return 1 - F.pow(1 - least, F.lit(3.0))


def _length_band(text: Column) -> Column:
    """Lengths that are judged together: each half of a power of two."""
    return F.floor(F.log2(F.length(text)) * 2).cast("int")


def _least_random(tested: DataFrame) -> dict[tuple[int, int], int]:
    """Per encoding and length band, the chance in percent from which strings count as random.

    The strings from ``SURE_CHANCE`` on estimate how many random ones lie above
    any other chance. The lowest chance is taken above which enough of the
    strings are random. One string more is presumed among the sure ones, except
    where words are written alike. The counts by encoding, band and percent are
    few, whatever the input.
    """
    group = ["encoding", "band"]
    counts = tested.select(F.explode("tested").alias("t")).groupBy("t.encoding", "t.band", "t.percent").count()
    sure = F.sum(F.when(F.col("percent") >= SURE_CHANCE, F.col("count")).otherwise(0)).over(Window.partitionBy(*group))
    above = F.sum("count").over(Window.partitionBy(*group).orderBy(F.col("percent").desc()))
    random = (F.col("sure") + (F.col("encoding") >= WORD_ENCODINGS).cast("int")) * (100 - F.col("percent")) / (100 - SURE_CHANCE)
    passing = counts.withColumns({"sure": sure, "above": above}).where(
        (F.col("percent") >= LEAST_CHANCE) & (F.col("above") * (1 - FALSE_FINDS) <= random)
    )
    return {(r["encoding"], r["band"]): r["from"] for r in passing.groupBy(*group).agg(F.min("percent").alias("from")).collect()}


def _of_kind(kind: str) -> Column:
    return F.filter("secrets", lambda s: s["kind"] == kind)


def _placed(spans: Column, kind: str, order: int) -> Column:
    """Spans as structs that sort by start, then by the order of their kind."""
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind")
        ),
    )


def find_secrets(docs: DataFrame, leave_out: tuple[str, ...] = ()) -> DataFrame:
    """Add ``secrets``, a list of (kind, start, end), to every row of ``docs``.

    Places are code points, end exclusive. Kinds are assign, access and hex
    for the known forms, and random for strings that pass the randomness
    tests and overlap none of those. The list is sorted by start, then kind in
    this order. A null or empty text has none. Columns named in ``leave_out``,
    such as the text itself, are not carried along. An existing column
    ``secrets`` is replaced.
    """
    work = Workspace(docs.sparkSession, "secrets")
    text = F.coalesce(F.col("text"), F.lit(""))
    lower = F.lower(text)
    named = F.lit(False)
    for name in ASSIGNED_NAMES:
        named = named | F.contains(lower, F.lit(name))
    none = F.array().cast(SPANS)
    found = F.concat(
        F.when(named, _spans(text, ASSIGNED, "assign", 2, ASSIGNED_LENGTH)).otherwise(none),
        F.when(F.contains(text, F.lit("AKIA")), _spans(text, ACCESS, "access", 0, ACCESS_LENGTH)).otherwise(none),
        F.when(text.rlike(HEX), _spans(text, HEX, "hex")).otherwise(none),
    )
    strings = F.when(text.rlike(CANDIDATE), _spans(text, CANDIDATE, "random")).otherwise(none)
    columns = [c for c in docs.columns if c != "secrets" and c not in leave_out]
    docs = set_aside(docs.select("text", *[c for c in columns if c != "text"]), "text")
    rows = docs.withColumns({"secrets": found, "tested": strings}).drop(*leave_out)

    def test(span: Column) -> Column:
        def judged(encoding: Column) -> Column:
            percent = F.floor(_chance(span["text"], encoding) * 100).cast("int")
            places = span["start"].alias("start"), span["end"].alias("end")
            return F.struct(*places, encoding.alias("encoding"), _length_band(span["text"]).alias("band"), percent.alias("percent"))

        return _named(_encoding(span["text"]), judged)

    def apart(span: Column) -> Column:
        return ~F.exists("secrets", lambda known: (known["start"] < span["end"]) & (span["start"] < known["end"]))

    rows = work.store(rows.withColumn("tested", F.transform(F.filter("tested", apart), test)), "tested")
    least = _least_random(rows)
    random = F.filter("tested", lambda t: F.lit(False))
    if least:
        limits = F.create_map(*[F.lit(x) for (encoding, band), percent in least.items() for x in (f"{encoding} {band}", percent)])
        random = F.filter("tested", lambda t: t["percent"] >= F.coalesce(limits[F.concat_ws(" ", t["encoding"], t["band"])], F.lit(101)))
    parts = [_placed(_of_kind(kind), kind, order) for order, kind in enumerate(KINDS)]
    ordered = F.array_sort(F.concat(*parts, _placed(random, "random", len(KINDS))))
    final = F.transform(
        ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    )
    return rows.withColumn("secrets", final).select(*brought_back(columns, ("text",)), "secrets")


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_summary(docs: DataFrame) -> DataFrame:
    """Per document: spans of each known form counted and digested, and all spans as text."""
    found = find_secrets(docs.select("doc_id", "text"), leave_out=("text",))
    counts = [F.size(_of_kind(k)).cast("long").alias(f"n_{k}") for k in KINDS]
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *counts, F.sha2(_written(known).cast("binary"), 256).alias("base_sha256"), _written(F.col("secrets")).alias("spans")
    )


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mark``; other columns and texts without secrets stay as they are."""
    found = find_secrets(set_aside(docs, "text"))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def put(state: Column, span: Column) -> Column:
        gap = F.substr("text", state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        new = span["start"] >= state["at"]
        text = F.when(new, F.concat(state["text"], gap, F.lit(mark))).otherwise(state["text"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), text.alias("text"))

    def rest(state: Column) -> Column:
        return F.concat(state["text"], F.substr("text", state["at"] + 1, F.length("text")))

    cleaned = F.when(F.size("secrets") > 0, F.aggregate("secrets", start, put, rest)).otherwise(F.col("text"))
    return found.withColumn("text", cleaned).select(*brought_back(docs.columns, ("text",)))
