"""Column expressions that read the JSON action payload.

The payload is parsed once into a VARIANT, which keeps three cases apart that a
typed struct would merge: an absent key (SQL NULL), a key holding JSON null (a
variant null) and a present value. Everything stays a native expression, so it
runs inside whole-stage code generation with no Python on the row path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

# A text amount is a number only if, once surrounding white space is trimmed, it
# is an optional sign, digits with at most one decimal point (at least one
# digit), and an optional exponent.
NUMBER_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# What comes before a number in JSON text, whole strings included, and the number.
NUMBERS_IN_JSON = (
    r'\G([^"\d-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"\d-]*+)*+)(-?\d[\d.eE+-]*+)'
)

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _listed(payload: Column) -> Column:
    """JSON text parsed inside brackets: the parser ignores what follows a value, but not
    there. Invalid JSON gives NULL."""
    return F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))


def _only_value(listed: Column) -> Column:
    """The value of a parsed list that has just one."""
    return F.when(F.try_variant_get(listed, "$[1]", "variant").isNull(), F.try_variant_get(listed, "$[0]", "variant"))


def with_payload(df: DataFrame, column: str, name: str) -> DataFrame:
    """Adds the payload as a VARIANT: JSON text is parsed, once per row, because its parse
    has a projection of its own; a column that is already a VARIANT is used as it is."""
    data_type = df.schema[column].dataType
    if isinstance(data_type, VariantType):
        return df.withColumn(name, F.col(column))
    return df.withColumn(name, _listed(F.col(column).cast("string"))).withColumn(name, _only_value(F.col(name)))


def written_number(payload: Column, key: str) -> Column:
    """The number under ``key`` of a JSON object, digit for digit as the text has it.

    Parsers return a number's value, not its text, so numbers are put in quotes first;
    those inside strings are passed over."""
    return F.get_json_object(F.regexp_replace(payload, NUMBERS_IN_JSON, '$1"$2"'), f"$.{key}")


def is_object(payload: Column) -> Column:
    """True when the parsed payload is a JSON object (never NULL)."""
    return F.coalesce(F.try_variant_get(payload, "$", "map<string,variant>").isNotNull(), F.lit(False))


def payload_field(payload: Column, key: str) -> Column:
    """The value under ``key``: SQL NULL when absent or not an object, a variant
    null when the key holds JSON null."""
    return F.try_variant_get(payload, f"$.{key}", "variant")


def finite_or_null(x: Column) -> Column:
    """Keep finite doubles; NaN and infinities become NULL."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def variant_kind(value: Column) -> Column:
    """The variant's scalar type name (STRING, BIGINT, DECIMAL(p,s), ...)."""
    return F.schema_of_variant(value)


# Staged evaluation over a DataFrame. Catalyst keeps a projection separate when
# merging it would repeat an expensive expression, so each stage below runs
# once per row: parse the payload, pick each field, classify it, convert it.

PAYLOAD_KEYS = {"amount": "_amt", "assetPriceUSD": "_prc", "assetSymbol": "_sym"}


def with_payload_parts(df: DataFrame, column: str = "actionData", keys: dict[str, str] = PAYLOAD_KEYS):
    """Adds ``_obj`` (payload is an object) and, per key, the field's variant
    (``<p>``), kind (``<p>_kind``), text (``<p>_text``) and the double its
    number rule gives (``<p>_num``)."""
    parsed = with_payload(df, column, "_p")
    fields = parsed.withColumns(
        {"_obj": is_object(F.col("_p")), **{p: payload_field(F.col("_p"), k) for k, p in keys.items()}}
    ).drop("_p")
    kinds = fields.withColumns(
        {
            **{f"{p}_kind": variant_kind(F.col(p)) for p in keys.values()},
            **{f"{p}_text": F.try_variant_get(F.col(p), "$", "string") for p in keys.values()},
        }
    )
    numbers = {}
    for p in keys.values():
        kind, text = F.col(f"{p}_kind"), F.col(f"{p}_text")
        trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
        candidate = F.when(kind == "STRING", F.when(trimmed.rlike(NUMBER_TEXT), trimmed)).when(is_number(p), text)
        numbers[f"{p}_x"] = candidate.try_cast("double")
    converted = kinds.withColumns(numbers)
    return converted.withColumns({f"{p}_num": finite_or_null(F.col(f"{p}_x")) for p in keys.values()}).drop(
        *[f"{p}_x" for p in keys.values()]
    )


def part_number(prefix: str, default: float = 0.0) -> Column:
    """The ledger number of a staged field: default when absent or not an
    object, NULL for JSON null or a non-number."""
    value = F.col(prefix)
    return (
        F.when(~F.col("_obj") | value.isNull(), F.lit(default))
        .when(F.is_variant_null(value), F.lit(None).cast("double"))
        .otherwise(F.col(f"{prefix}_num"))
    )


def part_text(prefix: str, default: str = "") -> Column:
    """The ledger text of a staged field, exactly as written."""
    value = F.col(prefix)
    return (
        F.when(~F.col("_obj") | value.isNull(), F.lit(default))
        .when(F.is_variant_null(value), F.lit(None).cast("string"))
        .when(F.col(f"{prefix}_kind") == "STRING", F.col(f"{prefix}_text"))
        .otherwise(F.to_json(value))
    )


def is_number(prefix: str) -> Column:
    """The staged field is a JSON number."""
    kind = F.col(f"{prefix}_kind")
    return kind.isin(*_INTEGRAL) | kind.startswith("DECIMAL")


def part_raw_text(prefix: str, payload: Column, key: str) -> Column:
    """A staged field as written: string content, a number's own digits, or other JSON text."""
    return (
        F.when(F.col(f"{prefix}_kind") == "STRING", F.col(f"{prefix}_text"))
        .when(is_number(prefix), written_number(payload, key))
        .otherwise(F.to_json(F.col(prefix)))
    )


def part_present(prefix: str) -> Column:
    """The object holds the key with a non-null value."""
    value = F.col(prefix)
    return F.coalesce(value.isNotNull() & ~F.is_variant_null(value), F.lit(False))


def part_valid_number(prefix: str) -> Column:
    """The object holds the key with a value that reads as a number."""
    return part_present(prefix) & F.col(f"{prefix}_num").isNotNull()


def filter_after_projection(df, condition: Column):
    """Rows of ``df`` where ``condition`` (over its projected columns) holds,
    evaluated after the projection. A plain filter would be pushed below the
    staged projections with every column definition inlined, repeating the
    payload parse many times per row; a filter on generated output stays put."""
    return (
        df.select(F.explode(F.array(F.struct(condition.alias("_keep"), F.struct(*df.columns).alias("_row")))).alias("_g"))
        .where(F.col("_g._keep"))
        .select("_g._row.*")
    )
