"""Avro binary decoding written as Spark column expressions.

A payload is one bare Avro binary datum of a flat record whose fields are
primitive types, read from a given byte (0 by default), with no container
header and no schema-registry prefix.  Bytes after the record are ignored.

The decoder runs inside the JVM: the payload is viewed as its hex string once
per row and every field is read with ``substring`` / ``conv`` / bit
arithmetic, so the whole decode stays in whole-stage code generation and needs
no Python worker and no external Avro package.  Each field is one projection
whose only input from the previous field is the byte position, which keeps the
plan linear in the number of fields.

Encoding rules (Avro 1.x specification, binary encoding):

* ``int`` / ``long``: zig-zag varint, at most 5 / 10 bytes;
* ``string`` / ``bytes``: an ``int`` length, then that many bytes; strings are
  UTF-8 and invalid sequences are replaced by U+FFFD;
* ``float`` / ``double``: 4 / 8 bytes of little-endian IEEE 754;
* ``boolean``: one byte, 1 is true and any other value false.

A row that cannot be read gets a reason in the error column:

* ``null_payload``: the payload is null;
* ``malformed``: a negative length, or a varint longer than its type allows;
* ``end_of_input``: the bytes end before the last field is complete.

The first problem met while reading from the start byte decides the reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.stages import stage_boundary

# Reasons a payload cannot be read.
NULL_PAYLOAD = "null_payload"
MALFORMED = "malformed"
END_OF_INPUT = "end_of_input"

# Type names accepted in a record spec, case-insensitive, mapped to the Avro
# primitive they denote.  Both the Avro spelling and the table (Hive) spelling
# are accepted: long/bigint and bytes/binary.
SPEC_TYPE_NAMES = {
    "string": "string",
    "int": "int",
    "long": "long",
    "bigint": "long",
    "float": "float",
    "double": "double",
    "boolean": "boolean",
    "bytes": "bytes",
    "binary": "bytes",
}

SPARK_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "long": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "bytes": T.BinaryType(),
}

# Longest varint, in bytes, for each integral Avro type.
_VARINT_MAX = {"int": 5, "long": 10}


class SpecError(ValueError):
    """A record spec that cannot be turned into a schema."""


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # Avro primitive: string, bytes, int, long, float, double, boolean

    @property
    def spark_type(self) -> T.DataType:
        return SPARK_TYPES[self.kind]


def parse_spec(spec: str) -> list[Field]:
    """Parse a spec ``name:type,name:type`` into fields, in payload order.

    Entries are split on ``,`` and then ``:`` without trimming, so a space
    after a comma becomes part of the next field name.  Text after a second
    ``:`` is ignored.  An entry without a type, or with a type outside
    ``SPEC_TYPE_NAMES``, rejects the whole spec with a ``SpecError``.
    """
    if spec is None or spec == "":
        raise SpecError("empty spec")
    fields = []
    for entry in spec.split(","):
        parts = entry.split(":")
        if len(parts) < 2:
            raise SpecError(f"field {entry!r} has no type")
        name, type_name = parts[0], parts[1]
        kind = SPEC_TYPE_NAMES.get(type_name.lower())
        if kind is None:
            raise SpecError(f"field {name!r} has unsupported type {type_name!r}")
        fields.append(Field(name, kind))
    return fields


def spec_schema(fields: list[Field]) -> T.StructType:
    """The Spark schema of decoded records."""
    return T.StructType([T.StructField(f.name, f.spark_type, True) for f in fields])


# ---------------------------------------------------------------------------
# Byte-level helpers.  Positions are 0-based byte offsets (int columns).  A
# "word" is the 8 bytes starting at a position, read big-endian into a long
# with one ``conv`` call (missing bytes past the end read as zero); single
# bytes are then taken out of it with shifts, which keeps every field to one
# string operation and a little integer arithmetic.

def _word(value: Column, pos: Column) -> Column:
    digits = F.rpad(F.hex(F.substring(value, pos + 1, 8)), 16, "0")
    return F.conv(digits, 16, -10).cast("long")


def _byte_of(word: Column, i: int) -> Column:
    """Unsigned value of byte ``i`` (0 to 7) of a word."""
    return F.shiftrightunsigned(word, 56 - 8 * i).bitwiseAND(F.lit(0xFF))


def _swap_bytes(word: Column, width: int) -> Column:
    """The first ``width`` bytes of a word read little-endian, as an unsigned long."""
    out = F.lit(0).cast("long")
    for i in range(width):
        out = out.bitwiseOR(F.shiftleft(_byte_of(word, i), 8 * i))
    return out


def _pow2(exponent: Column) -> Column:
    return F.pow(F.lit(2.0), exponent)


def _double_from_bits(bits: Column) -> Column:
    """IEEE 754 binary64 value of a 64-bit pattern held in a long."""
    exp = F.shiftright(bits, 52).bitwiseAND(F.lit(0x7FF))
    mant = bits.bitwiseAND(F.lit((1 << 52) - 1))
    mag = (
        F.when(exp == 0x7FF, F.when(mant == 0, F.lit(float("inf"))).otherwise(F.lit(float("nan"))))
        .when(exp == 0, mant.cast("double") * _pow2(F.lit(-1074)))
        .otherwise((mant + F.lit(1 << 52)).cast("double") * _pow2(exp - 1075))
    )
    return F.when(bits < 0, -mag).otherwise(mag)


def _float_from_bits(bits: Column) -> Column:
    """IEEE 754 binary32 value of a 32-bit pattern held (unsigned) in a long."""
    exp = F.shiftright(bits, 23).bitwiseAND(F.lit(0xFF))
    mant = bits.bitwiseAND(F.lit((1 << 23) - 1))
    mag = (
        F.when(exp == 0xFF, F.when(mant == 0, F.lit(float("inf"))).otherwise(F.lit(float("nan"))))
        .when(exp == 0, mant.cast("double") * _pow2(F.lit(-149)))
        .otherwise((mant + F.lit(1 << 23)).cast("double") * _pow2(exp - 150))
    )
    return F.when(bits >= (1 << 31), -mag).otherwise(mag).cast("float")


# Codes for the varint length column: positive is the byte count.
_V_EOI = -1
_V_MALFORMED = -2


def _varint_byte(words: list[Column], i: int) -> Column:
    return _byte_of(words[i // 8], i % 8)


def _varint_length(words: list[Column], avail: Column, max_bytes: int) -> Column:
    """Byte count of the varint at the start of ``words``, or a negative problem code."""
    expr = None
    for i in range(max_bytes):
        cond_end = avail <= i
        cond_last = _varint_byte(words, i).bitwiseAND(F.lit(0x80)) == 0
        expr = (F if expr is None else expr).when(cond_end, F.lit(_V_EOI)).when(cond_last, F.lit(i + 1))
    return expr.otherwise(F.lit(_V_MALFORMED))


def _varint_raw(words: list[Column], length: Column, max_bytes: int) -> Column:
    """The 7-bit groups of a varint of known ``length``, combined in a long."""
    raw = F.lit(0).cast("long")
    for i in range(max_bytes):
        group = F.shiftleft(_varint_byte(words, i).bitwiseAND(F.lit(0x7F)), 7 * i)
        raw = raw.bitwiseOR(F.when(length > i, group).otherwise(F.lit(0).cast("long")))
    return raw


def _zigzag_int(raw: Column) -> Column:
    """Avro ``int`` value of raw varint groups: keep 32 bits, then zig-zag."""
    low = raw.bitwiseAND(F.lit(0xFFFFFFFF))
    half = F.shiftright(low, 1)
    return F.when(low.bitwiseAND(F.lit(1)) == 1, -half - 1).otherwise(half).cast("int")


def _zigzag_long(raw: Column) -> Column:
    half = F.shiftrightunsigned(raw, 1)
    return F.when(raw.bitwiseAND(F.lit(1)) == 1, F.bitwise_not(half)).otherwise(half)


# ---------------------------------------------------------------------------
# The decoder.

_N, _P, _E, _L = "__avro_size", "__avro_pos", "__avro_err", "__avro_len"
_W0, _W1, _RAW = "__avro_w0", "__avro_w1", "__avro_raw"


def decode_avro(
    df: DataFrame,
    fields: list[Field] | str,
    value_col: str = "value",
    start: int = 0,
    error_col: str = "decode_error",
    end_col: str | None = None,
    raw_strings: bool = False,
    keep: list[str] | None = None,
    split_stages: bool = True,
) -> DataFrame:
    """Decode the Avro payload in ``value_col`` into one column per field.

    Returns ``keep`` (default: every input column) followed by one column per
    field, named and typed as the spec says, and ``error_col`` holding the
    reason the payload could not be read (null when it could; the fields are
    then null).  ``end_col``, when given, receives the byte position right
    after the record, so ``octet_length(value) - end`` counts trailing bytes.
    With ``raw_strings`` every string field is also returned undecoded, as
    binary, in ``<name>__bytes``.

    The output passes through a generator, which stops filters on the decoded
    columns from being copied back into the field-by-field projections.
    """
    if isinstance(fields, str):
        fields = parse_spec(fields)
    keep = list(df.columns) if keep is None else list(keep)
    clash = {f.name for f in fields} & set(keep + [error_col, end_col])
    if clash:
        raise ValueError(f"decoded field names {sorted(clash)} clash with kept columns; drop or rename them")
    value = F.col(value_col)
    size, pos, err, vlen = F.col(_N), F.col(_P), F.col(_E), F.col(_L)

    out = df.select(
        *[F.col(c) for c in keep],
        value.alias("__avro_value"),
        F.octet_length(value).alias(_N),
        F.lit(start).alias(_P),
        F.when(value.isNull(), F.lit(NULL_PAYLOAD)).alias(_E),
    )
    value = F.col("__avro_value")
    decoded: list[str] = []
    raws: list[str] = []

    def carry() -> list[Column]:
        return [F.col(c) for c in keep + ["__avro_value", _N] + decoded + raws]

    ok = err.isNull()
    w0, w1, raw_col = F.col(_W0), F.col(_W1), F.col(_RAW)
    for i, fld in enumerate(fields):
        col_name = f"__avro_f{i}"
        long_words = fld.kind == "long"
        # Read the word(s) at the current position.
        if split_stages and i > 0:
            out = out.select(*carry(), stage_boundary(pos).alias(_P), err)
        words_sel = [F.when(ok, _word(value, pos)).alias(_W0)]
        if long_words:
            words_sel.append(F.when(ok, _word(value, pos + 8)).alias(_W1))
        out = out.select(*carry(), pos, err, *words_sel)
        words = [w0, w1] if long_words else [w0]
        avail = size - pos
        if fld.kind in ("int", "long", "string", "bytes"):
            max_bytes = _VARINT_MAX.get(fld.kind, 5)
            out = out.select(
                *carry(), pos, err, *words,
                F.when(ok, _varint_length(words, avail, max_bytes)).alias(_L),
            )
            out = out.select(
                *carry(), pos, err, vlen,
                _varint_raw(words, vlen, max_bytes).alias(_RAW),
            )
            varint_err = (
                F.when(vlen == _V_EOI, F.lit(END_OF_INPUT))
                .when(vlen == _V_MALFORMED, F.lit(MALFORMED))
            )
            read = ok & (vlen > 0)
            if fld.kind in ("int", "long"):
                num = _zigzag_int(raw_col) if fld.kind == "int" else _zigzag_long(raw_col)
                out = out.select(
                    *carry(),
                    F.when(read, pos + vlen).otherwise(pos).alias(_P),
                    F.coalesce(err, varint_err).alias(_E),
                    F.when(read, num).alias(col_name),
                )
            else:
                # A length (an int varint), then the bytes themselves.
                data_len = _zigzag_int(raw_col)
                start_pos = pos + vlen
                problem = (
                    F.when(varint_err.isNotNull(), varint_err)
                    .when(data_len < 0, F.lit(MALFORMED))
                    .when(data_len > size - start_pos, F.lit(END_OF_INPUT))  # a sum could overflow
                )
                out = out.select(
                    *carry(),
                    F.when(read, start_pos).otherwise(pos).alias(_P),
                    F.coalesce(err, problem).alias(_E),
                    F.when(read, data_len).alias(_L),
                )
                out = out.select(
                    *carry(), err,
                    F.when(ok, pos + vlen).otherwise(pos).alias(_P),
                    F.when(ok, F.substring(value, pos + 1, vlen)).alias(col_name),
                )
        else:
            width = {"float": 4, "double": 8, "boolean": 1}[fld.kind]
            if fld.kind == "double":
                val = _double_from_bits(_swap_bytes(w0, 8))
            elif fld.kind == "float":
                val = _float_from_bits(_swap_bytes(w0, 4))
            else:
                val = _byte_of(w0, 0) == 1
            short = ok & (avail < width)
            out = out.select(
                *carry(),
                F.when(ok & ~short, pos + width).otherwise(pos).alias(_P),
                F.coalesce(err, F.when(short, F.lit(END_OF_INPUT))).alias(_E),
                F.when(ok & ~short, val).alias(col_name),
            )
        decoded.append(col_name)

    # Final shape: typed fields, error, end position, behind a generator.
    final_cols: list[Column] = [F.col(c) for c in keep]
    for i, fld in enumerate(fields):
        src = F.when(ok, F.col(f"__avro_f{i}"))
        if fld.kind == "string":
            final_cols.append(F.make_valid_utf8(src.cast("string")).alias(fld.name))
        else:
            final_cols.append(src.cast(fld.spark_type).alias(fld.name))
    final_cols.append(err.alias(error_col))
    if end_col:
        final_cols.append(F.when(ok, pos).alias(end_col))
    if raw_strings:
        for i, fld in enumerate(fields):
            if fld.kind == "string":
                final_cols.append(F.when(ok, F.col(f"__avro_f{i}")).alias(f"{fld.name}__bytes"))
    return out.select(F.inline(F.array(F.struct(*final_cols))))


def _length_bytes(n: Column) -> Column:
    """Avro's encoding of a length of up to 31 bits: a zig-zag varint without needless bytes."""
    raw = n.cast("long") * 2
    parts = [F.unhex(F.lit(""))]
    for i in range(5):
        low = F.shiftright(raw, 7 * i).bitwiseAND(F.lit(0x7F))
        more = F.when(raw >= (1 << 7 * (i + 1)), 0x80).otherwise(0)
        byte = F.unhex(F.lpad(F.hex(low + more), 2, "0"))
        parts.append(byte if i == 0 else F.when(raw >= (1 << 7 * i), byte).otherwise(parts[0]))
    return F.concat(*parts[1:])


def encode_avro(fields: list[Field] | str) -> Column:
    """The bare Avro record of a row's columns named in ``fields``, which must all be strings.

    Invalid UTF-8 is written as U+FFFD. A null field gives a null record, as the spec has no nulls.
    """
    fields = parse_spec(fields) if isinstance(fields, str) else fields
    other = [f.name for f in fields if f.kind != "string"]
    if other or not fields:
        raise SpecError(f"only records of strings can be written, not the fields {other}")
    texts = [F.make_valid_utf8(F.col(f"`{f.name}`")).cast("binary") for f in fields]
    return F.concat(*[part for text in texts for part in (_length_bytes(F.octet_length(text)), text)])
