"""Typed fields of the trade event payload (decoded_log JSON text).

Keys are case-sensitive top-level JSON keys. Every field is read as text first:
Spark's JSON reader then accepts both quoted and bare numbers (bare integers wider
than 64 bits keep their digits), and JSON booleans become 'true'/'false'. A text
that is not exactly one JSON object gives a NULL struct, which is how unparseable
payloads are told apart from missing keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Keys of a Trade event payload, as they are spelled in the payload.
TRADE_KEYS = [
    "trader",
    "subject",
    "isBuy",
    "shareAmount",
    "ethAmount",
    "protocolEthAmount",
    "subjectEthAmount",
    "supply",
]

# Key of an object put behind the payload while it is parsed.
_END = "_end"

TRADE_PAYLOAD = T.StructType([T.StructField(k, T.StringType()) for k in [*TRADE_KEYS, _END]])

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_INTEGER_TEXT = r"^-?[0-9]+$"


def parse_trade_payload(payload: Column | str) -> Column:
    """Parse payload text into a struct of text fields; NULL unless the text is one JSON object.

    The reader stops at the end of the first value and takes blank text for an
    empty record. So the payload is read as the first of two array elements, with an
    end mark as the second: blank text and anything else beside the object then breaks
    the array, adds an element, or closes the array before the mark.
    """
    col = F.col(payload) if isinstance(payload, str) else payload
    text = F.concat(F.lit("["), col, F.lit(f',{{"{_END}":"1"}}]'))
    values = F.from_json(text, T.ArrayType(TRADE_PAYLOAD), _STRICT)
    whole = F.filter(F.array(values), lambda found: (F.size(found) == 2) & (F.get(found, F.lit(1))[_END] == "1"))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def exact_integer(text: Column) -> Column:
    """Integer text as decimal(38,0); NULL unless the text is a plain integer that fits."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(T.DecimalType(38, 0)))


def json_flag(text: Column) -> Column:
    """A JSON boolean or the text 'true'/'false' as boolean; anything else NULL."""
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def payload_is_object(parsed: Column, payload: Column) -> Column:
    """True for a JSON object, false for other text, NULL for a NULL payload."""
    return F.when(payload.isNotNull(), parsed.isNotNull())


def trade_fields(parsed: Column, fields: list[str] | None = None) -> dict[str, Column]:
    """Typed trade columns from a parsed payload struct, by output name.

    Invalid JSON gives NULL fields because the struct is NULL then.
    """

    def amount(key: str) -> Column:
        return exact_integer(parsed[key])

    out = {
        "trader": F.lower(parsed["trader"]),
        "subject": F.lower(parsed["subject"]),
        "is_buy": json_flag(parsed["isBuy"]),
        "share_amount": amount("shareAmount"),
        "eth_amount_wei": amount("ethAmount"),
        "protocol_fee_wei": amount("protocolEthAmount"),
        "subject_fee_wei": amount("subjectEthAmount"),
        "supply": amount("supply"),
    }
    if fields is None:
        return out
    return {k: out[k] for k in fields}
