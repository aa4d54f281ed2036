"""Column expressions that stay inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: ASCII controls \t \n \v \f \r, the
# separators \x1c-\x1f, space, NEL, NBSP and the Unicode space separators.
WHITESPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

TWO_POW_52 = 4503599627370496.0


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode included; keep the inside."""
    return F.regexp_replace(c, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def seeded_uniform(seed: int, purpose: str, *cols: Column | str) -> Column:
    """A repeatable draw in [0, 1) from the row's key.

    The first 13 hex digits of md5("<seed>:<purpose>:<k1>:<k2>...") read as an
    integer and divided by 2^52. It depends only on the key, so it is the same
    under any partitioning, retry or rerun.
    """
    parts = [F.lit(str(seed)), F.lit(purpose)] + [
        F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit("\u0000"))
        for c in cols
    ]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint").cast("double") / F.lit(TWO_POW_52)


def file_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def file_stem(name: Column) -> Column:
    """The name before its last '.', or all of it without a '.'."""
    return F.when(name.contains("."), F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)


def file_extension(name: Column) -> Column:
    """Text after the last '.', case kept; empty without a '.'."""
    return F.regexp_extract(name, r"\.([^.]*)$", 1)


def is_top_level(path: Column, folder: str) -> Column:
    """True when the path lies directly under ``folder``."""
    root = folder if folder.endswith("/") else folder + "/"
    rest = F.substring(path, len(root) + 1, 1 << 30)
    return path.startswith(root) & ~rest.contains("/")


IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "bmp", "tiff", "tif")


def has_image_extension(name: Column, extensions=IMAGE_EXTENSIONS) -> Column:
    """Name ends in one of the extensions, written all lower or all upper case."""
    alts = "|".join(list(extensions) + [e.upper() for e in extensions])
    return name.rlike(rf"\.({alts})$")


def any_nan(arr: Column) -> Column:
    """True when any element of a numeric array is NaN."""
    return F.exists(arr, lambda x: F.isnan(x))


def argmax(arr: Column) -> Column:
    """0-based index of the first largest element."""
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")


def logsumexp(arr: Column) -> Column:
    """ln(sum(exp(z))) computed without overflow."""
    m = F.array_max(arr).cast("double")
    return m + F.log(F.aggregate(arr, F.lit(0.0), lambda acc, z: acc + F.exp(z.cast("double") - m)))


def softmax(arr: Column) -> Column:
    """Class probabilities exp(z_j) / sum_k exp(z_k), shifted by the maximum."""
    m = F.array_max(arr).cast("double")
    total = F.aggregate(arr, F.lit(0.0), lambda acc, z: acc + F.exp(z.cast("double") - m))
    return F.transform(arr, lambda z: F.exp(z.cast("double") - m) / total)


def sigmoid(z: Column) -> Column:
    """1 / (1 + exp(-z)); NaN stays NaN."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z.cast("double")))


def threshold(prob: Column, cut: float = 0.5) -> Column:
    """1 only when the probability is strictly above the cut; null for NaN or null."""
    return F.when(F.isnan(prob) | prob.isNull(), F.lit(None)).otherwise((prob > F.lit(cut)).cast("int"))


def softplus(x: Column) -> Column:
    """ln(1 + exp(x)) without overflow: max(x, 0) + ln(1 + exp(-|x|))."""
    return F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))


def clamped_neg_log(x: Column, cap: float = 100.0) -> Column:
    """min(-ln x, cap), with ln 0 read as minus infinity."""
    return F.when(x <= 0, F.lit(cap)).otherwise(F.least(-F.log(x), F.lit(cap)))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))
