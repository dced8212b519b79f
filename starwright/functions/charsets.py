"""Guessing the legacy character set of files that aren't Unicode, with built-in functions only.

Read as Latin-1, a file keeps one character per byte, and any other single-byte character set is a translation of
the upper 128. A wrong one turns accented letters into symbols, mixes alphabets and puts capitals inside words, so
the right one is taken to be that whose words look most like those of one language.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.encodings import FALLBACK_ENCODING

# The character sets that are tried; of equally plausible ones the first wins.
CHARSETS = [
    "iso-8859-1",
    "cp1252",
    "cp850",
    "mac-roman",
    "cp1250",
    "iso-8859-2",
    "cp1254",
    "cp1251",
    "koi8-r",
    "cp866",
    "cp1253",
]

_LATIN = "abcdefghijklmnopqrstuvwxyz"
# The lower-case letters of each language.
ALPHABETS = {
    "Spanish": _LATIN + "áéíñóúüªº",
    "Portuguese": _LATIN + "àáâãçéêíóôõúªº",
    "French": _LATIN + "àâæçèéêëîïôœùûüÿ",
    "Italian and Catalan": _LATIN + "àçèéìíïòóùúü",
    "German": _LATIN + "äößü",
    "Nordic": _LATIN + "åäæéöø",
    "Polish": _LATIN + "ąćęłńóśźż",
    "Czech": _LATIN + "áčďéěíňóřšťúůýž",
    "Hungarian": _LATIN + "áéíóöőúüű",
    "Turkish": _LATIN + "çğıöşü",
    "Russian": "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
    "Greek": "αάβγδεέζηήθιίϊκλμνξοόπρσςτυύϋφχψωώ",
}
_LETTER_SETS = [frozenset(alphabet) for alphabet in ALPHABETS.values()]
# Marks that may stand before a word, and after it.
_OPENING_MARKS = "¡¿«“„‘€£§©–—"
_CLOSING_MARKS = "»”“’…€°®™–—"

_NON_ASCII_BYTES = bytes(range(0x80, 0x100))
# Words of plain ASCII read alike in all character sets, and so tell nothing.
_NON_ASCII_WORD_PATTERN = r"(?<![A-Za-z])[A-Za-z]*+[\x80-\xff][A-Za-z\x80-\xff]*+"


def recode_from_latin1(text: Column, charset: Column) -> Column:
    """Return what text that was read as Latin-1 says in one of the `CHARSETS`; for null, the text as it is."""
    as_read = _NON_ASCII_BYTES.decode(FALLBACK_ENCODING)
    meant = F.when(charset.isNull() | (charset == FALLBACK_ENCODING), text)
    for name in CHARSETS:
        meant = meant.when(
            charset == name,
            F.translate(text, as_read, _NON_ASCII_BYTES.decode(name, "replace")),
        )
    return meant


def _matches_alphabet(word: Column, alphabet: str) -> Column:
    """Return whether a word is spelt in an alphabet: in small letters, with an initial capital, or all in capitals."""
    small = f"[{alphabet}]"
    capital = f"[{alphabet.upper()}]"
    return word.rlike(
        rf"\A[{_OPENING_MARKS}]*+(?:{capital}?{small}*+|{capital}++)[{_CLOSING_MARKS}]*+\z"
    )


def detect_charsets(texts: DataFrame) -> DataFrame:
    """Return for each `file_path` the `charset` that makes the most bytes into words of a single language.

    `text` was read as Latin-1, and a file may come in any number of parts. A file of plain ASCII gets no row.
    """
    words = texts.select(
        "file_path",
        F.explode(
            F.regexp_extract_all("text", F.lit(_NON_ASCII_WORD_PATTERN), 0)
        ).alias("word"),
    )
    word = F.col("word")
    # Capitals alone count for less, as swapping Cyrillic character sets also swaps the case.
    in_capitals = word.rlike(r"\p{IsUppercase}") & ~word.rlike(r"\p{IsLowercase}")
    weight = F.col("count") * F.length(word) * F.when(in_capitals, 1).otherwise(2)
    by_language = (
        F.sum(F.when(_matches_alphabet(word, alphabet), weight).otherwise(0))
        for alphabet in ALPHABETS.values()
    )
    return (
        words.groupBy("file_path", "word")
        .count()
        .select("*", F.posexplode(F.lit(CHARSETS)).alias("rank", "charset"))
        .withColumn("word", recode_from_latin1(word, F.col("charset")))
        .groupBy("file_path", "rank", "charset")
        .agg(F.greatest(*by_language).alias("plausibility"))
        .groupBy("file_path")
        .agg(F.expr("max_by(charset, struct(plausibility, -rank)) AS charset"))
    )
