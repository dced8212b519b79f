"""Decode files with no declared encoding using only built-in Spark functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF8_BOM = b"\xef\xbb\xbf"
UTF16_BOMS = {"utf-16le": b"\xff\xfe", "utf-16be": b"\xfe\xff"}
# Every byte sequence is valid Latin-1, so this fallback never fails.
FALLBACK_ENCODING = "iso-8859-1"

_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def detect_encoding(data: Column) -> Column:
    """Detect the encoding from the byte order mark (BOM). Without a BOM, use UTF-8 if valid, otherwise Latin-1."""
    detected = F.when(F.startswith(data, F.lit(UTF8_BOM)), "utf-8-bom")
    for name, bom in UTF16_BOMS.items():
        detected = detected.when(F.startswith(data, F.lit(bom)), name)
    return detected.when(F.is_valid_utf8(data.cast("string")), "utf-8").otherwise(
        FALLBACK_ENCODING
    )


def ensure_utf16_bom(data: Column) -> Column:
    """Prepend a BOM to a UTF-16 CSV file that lacks one. Other files are returned unchanged.

    Only UTF-16 produces NUL bytes in a header line, as the high bytes of delimiters and ASCII letters.
    """
    header = F.substring_index(data.cast("string"), "\n", 1)
    first_nul_offset = F.octet_length(F.substring_index(header, "\0", 1))
    has_bom = F.startswith(data, F.lit(UTF8_BOM)) | F.left(data, F.lit(2)).isin(
        *UTF16_BOMS.values()
    )
    bom = F.when(first_nul_offset % 2 == 0, F.lit(UTF16_BOMS["utf-16be"])).otherwise(
        F.lit(UTF16_BOMS["utf-16le"])
    )
    return F.when(
        has_bom | (first_nul_offset == F.octet_length(header)), data
    ).otherwise(F.concat(bom, data))


def _decode_utf16(data: Column, encoding: str) -> Column:
    """Decode UTF-16. Spark fails on unpaired surrogates or an odd trailing byte, so replace them with U+FFFD first."""

    def code_unit_pattern(high_byte: str) -> str:
        return f"..{high_byte}" if encoding == "utf-16le" else f"{high_byte}.."

    non_surrogate = code_unit_pattern("(?!D[89A-F])..")
    high_surrogate = code_unit_pattern("D[89AB]")
    low_surrogate = code_unit_pattern("D[C-F]")
    repair_pattern = rf"\G((?:{non_surrogate}|{high_surrogate}{low_surrogate})*+)(?:{high_surrogate}..\z|....|..)"
    repaired_hex = F.regexp_replace(
        F.hex(data), repair_pattern, "$1" + _REPLACEMENT_CHAR.encode(encoding).hex()
    )
    return F.decode(F.unhex(repaired_hex), encoding)


def decode_text(data: Column, encoding: Column) -> Column:
    """Decode bytes to text, stripping any BOM and replacing invalid sequences with U+FFFD."""

    def strip_bom(bom: bytes) -> Column:
        return F.substr(data, F.lit(len(bom) + 1))

    text = F.when(encoding == "utf-8", data.cast("string"))
    text = text.when(
        encoding == "utf-8-bom", F.make_valid_utf8(strip_bom(UTF8_BOM).cast("string"))
    )
    for name, bom in UTF16_BOMS.items():
        text = text.when(encoding == name, _decode_utf16(strip_bom(bom), name))
    return text.otherwise(F.decode(data, FALLBACK_ENCODING))


def normalize_line_endings(text: Column) -> Column:
    """Convert CRLF and CR line endings to LF."""
    line_feed = F.lit("\n")
    return F.replace(F.replace(text, F.lit("\r\n"), line_feed), F.lit("\r"), line_feed)
