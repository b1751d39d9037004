"""Shortest round-trip text for floating-point values, in Java's layout.

The text has the fewest significant digits that read back to the same value
(``float`` values are read back as ``float``).  Values with
``0.001 <= |x| < 10^7`` are written plainly with at least one digit after the
point (``123.0``, ``0.001``); others as one digit, a point, more digits, ``E``
and the exponent (``1.0E7``, ``1.5E-4``).  Special values are ``NaN``,
``Infinity``, ``-Infinity``, ``0.0`` and ``-0.0``.

Spark's own cast follows the platform's ``Double.toString``, which on older
JVMs sometimes prints more digits than needed (``9.999999999999999E22`` for
``1.0E23``); this rendering does not depend on the JVM version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.stages import stage_boundary


def _sci_parts(text: Column) -> tuple[Column, Column]:
    """Significant digits and decimal exponent of a ``%e``-formatted number."""
    mant = F.regexp_extract(text, r"^-?([0-9.]+)e", 1)
    exp = F.regexp_extract(text, r"e([-+][0-9]+)$", 1).try_cast("int")
    digits = F.regexp_replace(F.regexp_replace(mant, r"\.", ""), r"0+$", "")
    return F.when(digits == "", F.lit("0")).otherwise(digits), exp


def _plain_parts(text: Column) -> tuple[Column, Column]:
    """Significant digits and decimal exponent of Java's ``toString`` text."""
    body = F.regexp_extract(text, r"^-?([0-9]+\.[0-9]+)", 1)
    e = F.coalesce(F.regexp_extract(text, r"E(-?[0-9]+)$", 1).try_cast("int"), F.lit(0))
    int_part = F.substring_index(body, ".", 1)
    all_digits = F.concat(int_part, F.substring_index(body, ".", -1))
    lead = F.length(all_digits) - F.length(F.regexp_replace(all_digits, r"^0+", ""))
    digits = F.regexp_replace(F.regexp_replace(all_digits, r"^0+", ""), r"0+$", "")
    return digits, F.length(int_part) - 1 - lead + e


def shortest_text(df: DataFrame, columns: dict[str, bool]) -> DataFrame:
    """Replace each named column by its shortest round-trip text.

    ``columns`` maps a column name to True for ``float`` (single precision)
    or False for ``double`` values.  Other columns pass through.  The work is
    split over a few projections so each intermediate is computed once.
    """
    order = list(df.columns)
    names = list(columns)

    def tmp(name: str, part: str) -> str:
        return f"__num_{part}_{name}"

    # Step 0, doubles only: the platform's text is kept when one digit less
    # no longer reads back (the usual case); only the other rows search.
    step0 = []
    for name, single in columns.items():
        step0.append(F.col(name).cast("string").alias(tmp(name, "j")))
    out = df.select("*", *step0)
    step0b = []
    for name, single in columns.items():
        x = F.col(name)
        jd, je = _plain_parts(F.col(tmp(name, "j")))
        step0b += [jd.alias(tmp(name, "jd")), je.alias(tmp(name, "je"))]
    out = out.select(*order, *[tmp(n, "j") for n in names], *step0b)
    step0c = []
    for name, single in columns.items():
        x = F.col(name)
        if single:
            step0c.append(F.lit(False).alias(tmp(name, "fast")))
            continue
        n = F.length(F.col(tmp(name, "jd")))
        shorter = None
        for k in range(2, 19):
            text = F.format_string(f"%.{k - 2}e", x)
            shorter = (F if shorter is None else shorter).when(n == k, text)
        fits_shorter = shorter.try_cast("double") == x
        infinite = (x == float("inf")) | (x == float("-inf"))
        fast = F.isnan(x) | infinite | (x == 0) | (n <= 1) | ~F.coalesce(fits_shorter, F.lit(False))
        step0c.append(stage_boundary(fast).alias(tmp(name, "fast")))
    out = out.select(*order, *[tmp(n, p) for n in names for p in ("j", "jd", "je")], *step0c)

    # Step 1: for the other rows, the shortest half-up candidate and the same
    # with one digit more.
    step1 = []
    for name, single in columns.items():
        x = F.col(name)
        wide = x.cast("double")
        back_type = "float" if single else "double"
        max_digits = 9 if single else 17
        cands = [F.format_string(f"%.{p - 1}e", wide) for p in range(1, max_digits + 1)]
        fits = [c.try_cast(back_type) == x for c in cands]
        chosen = F.coalesce(*[F.when(ok, c) for ok, c in zip(fits[:-1], cands[:-1])], cands[-1])
        longer = F.coalesce(
            *[F.when(ok, F.format_string(f"%.{i + 1}e", wide)) for i, ok in enumerate(fits[:-1])],
            cands[-1],
        )
        slow = ~stage_boundary(F.col(tmp(name, "fast")))
        step1 += [F.when(slow, chosen).alias(tmp(name, "c")), F.when(slow, longer).alias(tmp(name, "l"))]
    out = out.select(*order, *[tmp(n, p) for n in names for p in ("j", "jd", "je", "fast")], *step1)

    # Step 2: digits and exponents of the three texts.
    step2 = []
    for name in names:
        c_digits, c_exp = _sci_parts(F.col(tmp(name, "c")))
        l_digits, l_exp = _sci_parts(F.col(tmp(name, "l")))
        step2 += [
            c_digits.alias(tmp(name, "cd")), c_exp.alias(tmp(name, "ce")),
            l_digits.alias(tmp(name, "ld")), l_exp.alias(tmp(name, "le")),
        ]
    keep = [tmp(n, p) for n in names for p in ("l", "jd", "je", "fast")]
    out = out.select(*order, *keep, *step2)

    # Step 3: pick the digits.  When the longer text ends in 5 and is exactly
    # x, x lies halfway between two shortest decimals and the even one is
    # taken; for doubles the platform's text is kept when it is already that
    # short, its digits being rounded from the exact value.
    step3 = []
    for name, single in columns.items():
        x = F.col(name)
        back_type = "float" if single else "double"
        cd, ce = F.col(tmp(name, "cd")), F.col(tmp(name, "ce"))
        ld, le = F.col(tmp(name, "ld")), F.col(tmp(name, "le"))
        jd, je = F.col(tmp(name, "jd")), F.col(tmp(name, "je"))
        down = F.substring(ld, F.lit(1), F.length(ld) - 1)
        down_text = F.concat(
            F.when(x < 0, F.lit("-")).otherwise(F.lit("")), down.substr(1, 1), F.lit("."),
            down.substr(F.lit(2), F.lit(1_000)), F.lit("0e"), le.cast("string"),
        )
        tie = (
            (F.length(ld) == F.length(cd) + 1)
            & ld.endswith(F.lit("5"))
            & (F.col(tmp(name, "l")).try_cast("double") == x.cast("double"))
            & (F.substring(cd, -1, 1).try_cast("int") % 2 == 1)
            & (le == ce)
            & (down_text.try_cast(back_type) == x)
        )
        s_digits = F.when(tie, F.regexp_replace(down, r"0+$", "")).otherwise(cd)
        # For floats the candidate is rounded from the widened double's 17
        # digits, which is precise enough; the platform's float text is not
        # always correctly rounded, so it is used for doubles only.
        keep_java = stage_boundary(F.col(tmp(name, "fast"))) | (
            F.lit(False) if single else F.length(jd) <= F.length(s_digits)
        )
        step3 += [
            F.when(keep_java, jd).otherwise(s_digits).alias(tmp(name, "d")),
            F.when(keep_java, je).otherwise(ce).alias(tmp(name, "e")),
        ]
    out = out.select(*order, *step3)

    # Step 4, doubles only: Java rounds some long digits twice and so misses a neighbour with one
    # digit less.  Texts of up to 15 digits have no shorter one.
    step4 = []
    for name, single in columns.items():
        digits, exp = F.col(tmp(name, "d")), F.col(tmp(name, "e"))
        if not single:
            n = F.length(digits)
            low = digits.substr(F.lit(1), n - 1).try_cast("long")
            up_first = F.substring(digits, -1, 1) >= "5"
            tries = [F.when(up_first, low + 1).otherwise(low), F.when(up_first, low).otherwise(low + 1)]
            texts = [t.cast("string") for t in tries]
            size = F.abs(F.col(name))
            fits = [F.concat(t, F.lit("e"), (exp - n + 2).cast("string")).try_cast("double") == size for t in texts]
            shorter = F.when(n > 15, F.coalesce(*[F.when(ok, t) for ok, t in zip(fits, texts)]))
            exp = F.when(shorter.isNotNull(), exp + F.length(shorter) - n + 1).otherwise(exp)
            digits = F.coalesce(F.regexp_replace(shorter, r"0+$", ""), digits)
        step4 += [digits.alias(tmp(name, "d")), exp.alias(tmp(name, "e"))]
    out = out.select(*order, *step4)

    # Step 5: lay the digits out.
    final = []
    for name in order:
        if name not in columns:
            final.append(F.col(name))
            continue
        final.append(_layout(F.col(name), F.col(tmp(name, "d")), F.col(tmp(name, "e"))).alias(name))
    return out.select(*final)


def _layout(x: Column, digits: Column, exp: Column) -> Column:
    wide = x.cast("double")
    digits = F.when((digits == "") | digits.isNull(), F.lit("0")).otherwise(digits)
    sign = F.when(wide < 0, F.lit("-")).otherwise(F.lit(""))
    n = F.length(digits)
    plain_pos = F.concat(
        F.rpad(digits, F.greatest(exp + 1, n), "0").substr(F.lit(1), exp + 1),
        F.lit("."),
        F.when(n > exp + 1, digits.substr(exp + 2, F.lit(1_000))).otherwise(F.lit("0")),
    )
    plain_neg = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    plain = F.when(exp >= 0, plain_pos).otherwise(plain_neg)
    sci = F.concat(
        digits.substr(1, 1), F.lit("."),
        F.when(n > 1, digits.substr(F.lit(2), F.lit(1_000))).otherwise(F.lit("0")),
        F.lit("E"), exp.cast("string"),
    )
    magnitude = F.abs(wide)
    body = F.when((magnitude >= 1e-3) & (magnitude < 1e7), plain).otherwise(sci)
    return (
        F.when(F.isnan(wide), F.lit("NaN"))
        .when(wide == float("inf"), F.lit("Infinity"))
        .when(wide == float("-inf"), F.lit("-Infinity"))
        .when(wide == 0, wide.cast("string"))
        .otherwise(F.concat(sign, body))
    )
