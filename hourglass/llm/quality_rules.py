"""Line-first cleaning: drop bad lines, then the documents that lose too much.

Every line is judged by itself for punctuation, navigation and boilerplate.
Lines that fail are removed, and a document whose text shrinks too far is
rejected, as is one that is very short or mostly repeats its own phrases.
All of it is column expressions, so it runs where the scan runs, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.common import free_name, read_documents, with_n_chars

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20  # of the words, in windows that occur twice or more
MAX_LOST_PERCENT = 30  # of the word characters, in removed lines
WINDOW = 5

# Phrases of page furniture; a short line that holds one as whole words is boilerplate.
BOILERPLATE = (
    "all rights reserved",
    "accept cookies",
    "cookie policy",
    "privacy policy",
    "terms of use",
    "terms of service",
    "enable javascript",
    "javascript is disabled",
    "lorem ipsum",
)
BOILERPLATE_WORDS = 15
# Phrases that sentences hold as well; they count in very short lines and in those that
# do not end like a sentence.
PROMPTS = ("click here", "read more", "sign up", "log in", "share on")
PROMPT_WORDS = 5

# A line of at least MENU_PARTS links, of MENU_PART_WORDS words on average, is a menu.
MENU_PARTS = 3
MENU_PART_WORDS = 3
# So are at least MENU_LINES lines in a row that begin with a capital letter and have few
# words, no digit and no sentence mark, unless a line with a colon introduces them.
MENU_LINES = 4
MENU_LINE_WORDS = 4
# A line of capitalised words alone is a menu if it holds two of these, else a title.
LINK_WORDS = (
    "About", "Account", "Blog", "Careers", "Cart", "Contact", "Events", "FAQ", "Gallery", "Help", "Home",
    "Login", "News", "Prices", "Privacy", "Products", "Search", "Services", "Shop", "Support", "Terms",
)
# A line with this many words and no sentence mark at all is no prose.
UNMARKED_WORDS = 30

# Signs between links; those that also stand inside words or sentences count between spaces only.
_SEPARATORS = ("|", "\u2022", "\u2192", "\u203a", "\u25b8", "\u25ba", " \u00b7 ", " \u00bb ", " / ", " > ", " - ", " \u2013 ")
_PARTED = r"[|\u2022\u2192\u203a\u25b8\u25ba]|(?<=\s)[\u00b7\u00bb/>\u2013-](?=\s)"
_ENDED = r"[.!?\u2026\u3002\uff01\uff1f][\"')\u201d\u00bb]*\s*$|\u00ab"
# Marks inside or after sentences, and all signs of scripts that write sentences without marks.
_SENTENCE = (
    r".!?,;:\u2026\u3001\u3002\uff01\uff0c\uff1a\uff1b\uff1f\u060c\u061b\u061f\u06d4\u0964\u0589\u1361-\u1368"
    r"\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u4e00-\u9fff"
)
_UNMARKED = rf"^[^{_SENTENCE}]*$"
_UNMARKED_LINE = rf"(?:^|\n)[^\n{_SENTENCE}]++(?:\n|$)"
_CAPITALISED = r"^\s*+(?:\p{Lu}[\p{L}\p{N}&'-]*+(?:\s++|$)){4,12}$"

_LINKS = rf"(?:\b(?:{'|'.join(LINK_WORDS)})\b.*){{2}}"
_LIST_LINE = r"^\s*+(?:[^\p{Lu}\s]|.*\d)"
# Calls, assignments, blocks and statements, whose signs do not decorate a text.
_CODE = r"[;{}]\s*$|\w\([^()]*\)|\w\s*[-+*/|&<>=!]?=\s*\S|^\s*(?:#include|import|return|if|for|while|def|class)\b|//"

_SPACES = r"[\x20\x09-\x0D]+"
_SYMBOLS = r"[#*$%&|<>]"
_DOUBLED = ("!!", "!?", "?!", "??")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, _SPACES, -1), lambda w: w != "")


def _covered(positions: Column) -> Column:
    """Words inside the windows that begin at the sorted ``positions``."""
    steps = F.transform(
        positions,
        lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(positions, i + 1) - p, F.lit(WINDOW))),
    )
    return F.aggregate(steps, F.lit(0), lambda total, n: total + n)


def _repeated_starts(windows: Column) -> Column:
    """Sorted positions of the window hashes that occur more than once.

    The hashes are sorted together with their positions, so equal ones are neighbours.
    Up to 2**20 of them fit into plain numbers, position below and hash above, which
    sort much faster than pairs.
    """
    low = F.lit((1 << 20) - 1)
    packed = F.transform(windows, lambda h, i: F.shiftleft(F.shiftright(h, 20), 20) + i)
    pairs = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))

    def neighbours(s: Column, key: Callable, position: Callable) -> Column:
        repeated = F.filter(
            s,
            lambda e, i: F.coalesce(key(e) == key(F.get(s, i - 1)), F.lit(False))
            | F.coalesce(key(e) == key(F.get(s, i + 1)), F.lit(False)),
        )
        return F.sort_array(F.transform(repeated, position))

    def place(e: Column) -> Column:
        return e.bitwiseAND(low).cast("int")

    return F.when(
        F.size(windows) < (1 << 20),
        let(
            F.sort_array(packed),
            lambda s: neighbours(s, lambda e: F.get(windows, place(e)), place),
        ),
    ).otherwise(
        let(F.sort_array(pairs), lambda s: neighbours(s, lambda e: e["h"], lambda e: e["i"]))
    )


def repeat_words(words: Column) -> Column:
    """How many words lie in a five-word window that occurs twice or more in the text."""

    def count(hashes: Column) -> Column:
        # The last windows would reach past the end and are cut off.
        windows = F.slice(
            F.transform(
                hashes, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)])
            ),
            1,
            F.size(hashes) - WINDOW + 1,
        )
        return let(
            windows,
            lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), F.lit(0)).otherwise(
                let(_repeated_starts(g), _covered)
            ),
        )

    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(
        let(F.transform(words, lambda w: F.xxhash64(w)), count)
    )


def holds_any(text: Column, parts: Iterable[str]) -> Column:
    """Whether ``text`` holds one of ``parts``; much cheaper than a pattern."""
    return reduce(or_, [F.contains(text, F.lit(p)) for p in parts])


def _holds_phrase(text: Column, phrases: Iterable[str]) -> Column:
    """Whether ``text`` holds one of ``phrases`` as whole words."""
    return holds_any(text, phrases) & text.rlike(rf"\b(?:{'|'.join(phrases)})\b")


def line_passes(line: Column) -> Column:
    """Whether a line reads as prose.

    It fails with more than one mark of ``#*$%&|<>`` for every five words (decorated
    text, navigation bars) unless it is code, with doubled exclamation or question marks on
    more than a fifth of its words, or as a short line with a phrase of page furniture.  It
    also fails as a menu, which is links parted by signs or capitalised words with the usual
    names of links, and as a long line without any sentence mark.  Lines without a word pass.
    """

    def judge(n: Column) -> Column:
        marks = F.regexp_count(line, F.lit(_SYMBOLS))
        shouts = F.regexp_count(line, F.lit(r"[!?]{2,}"))
        furniture = (n <= BOILERPLATE_WORDS) & let(
            F.lower(line),
            lambda low: _holds_phrase(low, BOILERPLATE)
            | (_holds_phrase(low, PROMPTS) & ((n <= PROMPT_WORDS) | ~line.rlike(_ENDED))),
        )
        menu = holds_any(line, _SEPARATORS) & let(
            F.regexp_count(line, F.lit(_PARTED)),
            lambda k: (k >= MENU_PARTS - 1) & (n - k <= MENU_PART_WORDS * (k + 1)) & ~line.rlike(_ENDED) & ~line.rlike(_CODE),
        )
        unmarked = line.rlike(_UNMARKED) & ((n >= UNMARKED_WORDS) | (line.rlike(_CAPITALISED) & line.rlike(_LINKS)))
        decorated = (marks * 5 > n) & ~line.rlike(_CODE)
        return ~(decorated | (shouts * 5 > n) | furniture | menu | unmarked)

    return let(F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+")), judge)


def _menu_lines(lines: Column) -> Column:
    """For each line ``m`` if it lies in a run of short lines as menus have them.

    Blank lines neither break a run nor count in it; a line that introduces a list
    makes the lines after it no menu.
    """

    def kind(line: Column) -> Column:
        n = F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+"))
        short = (n <= MENU_LINE_WORDS) & line.rlike(_UNMARKED) & ~line.rlike(_LIST_LINE)
        introduces = F.rtrim(line).endswith(":")
        return F.when(n == 0, "b").when(short, "s").when(introduces, "i").otherwise("x")

    runs = F.split(F.array_join(F.transform(lines, kind), ""), "x", -1)

    def judge(run: Column) -> Column:
        before = F.substring_index(run, "i", 1)  # all of a run that holds no introduction
        menu = F.length(F.translate(before, "b", "")) >= MENU_LINES
        return F.when(menu, F.concat(F.translate(before, "s", "m"), F.substring(run, F.length(before) + 1, F.length(run)))).otherwise(run)

    judged = F.transform(runs, judge)
    return F.split(F.array_join(judged, "x"), "", -1)


def _prose(lines: Column) -> Column:
    """The lines that pass by themselves and lie in no menu."""
    return let(
        _menu_lines(lines),
        lambda kinds: F.filter(lines, lambda line, i: (F.get(kinds, i) != "m") & line_passes(line)),
    )


def quality_measures(text: Column) -> Column:
    """A struct of counts for one text, with ``cleaned``: the text without failing lines."""
    text = F.coalesce(text, F.lit(""))
    lines = F.split(text, "\n", -1)
    solid = F.filter(lines, lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    by_words = let(
        words_of(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeat_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    marked = holds_any(text, "#*$%&|<>")
    # Most texts hold nothing that could fail a line, and are not cut into lines for it.
    suspect = (
        marked
        | holds_any(text, _DOUBLED)
        | let(F.lower(text), lambda low: holds_any(low, BOILERPLATE + PROMPTS))
        | holds_any(text, _SEPARATORS)
        | text.rlike(_UNMARKED_LINE)
    )
    cleaned = F.when(suspect, F.array_join(let(lines, _prose), "\n")).otherwise(text)
    return let(
        by_words,
        lambda m: F.struct(
            m["n_words"].alias("n_words"),
            m["word_chars"].alias("word_chars"),
            F.when(marked, F.regexp_count(text, F.lit(_SYMBOLS))).otherwise(0).cast("long").alias("n_symbols"),
            let(solid, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            m["n_repeat_words"].alias("n_repeat_words"),
            cleaned.alias("cleaned"),
        ),
    )


def with_quality(docs: DataFrame, into: str) -> DataFrame:
    """``docs`` with the struct ``into``: the measures, ``lost_chars``, ``base_failed`` and ``kept``.

    Null, empty and blank texts have no words and fail.  Every row is judged by
    itself, so repeated rows get equal results; all other columns stay as they are.
    """
    # As the one element of an exploded array the measures are computed once; a filter on
    # a plain column would be pushed below it and compute them again for each mention.
    measured = docs.select("*", F.explode(F.array(quality_measures(F.col("text")))).alias(into))
    m = F.col(into)
    left = F.when(m["cleaned"] == F.col("text"), m["word_chars"]).otherwise(
        F.length(F.regexp_replace(m["cleaned"], _SPACES, ""))
    )
    failed = (m["n_words"] < MIN_WORDS) | (
        100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"]
    )
    lost = m["word_chars"] - left
    return measured.withColumn(
        into,
        m.withField("lost_chars", lost)
        .withField("base_failed", failed)
        .withField("kept", ~failed & (100 * lost <= MAX_LOST_PERCENT * m["word_chars"])),
    )


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the failing lines removed from their texts."""
    name = free_name(docs, "quality")
    kept = with_quality(docs, name).where(F.col(name)["kept"])
    return with_n_chars(kept.withColumn("text", F.col(name)["cleaned"]).drop(name))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and repetition counts of every document and whether its text is worth keeping."""
    docs = with_quality(read_documents(spark, data_dir).select("doc_id", "text"), "quality")
    q = F.col("quality")
    names = (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "lost_chars", "base_failed", "kept",
    )
    return docs.select("doc_id", *[q[n].alias(n) for n in names])
