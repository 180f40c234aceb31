"""Product lists: decoding list text and rendering the judge prompt.

Product lists sometimes arrive as text. They are decoded with Spark's JSON
reader (single-quoted strings allowed) and never evaluated as code: tuples,
calls such as ``list(map(...))``, unquoted items and cut-off text give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_OPTIONS = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false",
                 "allowUnquotedFieldNames": "false", "allowBackslashEscapingAnyCharacter": "false",
                 "mode": "PERMISSIVE"}


def decode_product_list(text: Column | str) -> Column:
    """array<string> from a list written as JSON text, else NULL."""
    t = F.col(text) if isinstance(text, str) else text
    stripped = F.regexp_replace(t, r"^\s+|\s+$", "")
    arr = F.from_json(stripped, "array<string>", _JSON_OPTIONS)
    # The reader stops after the first complete value; wrapping the text in
    # one more array and requiring a single element rejects trailing text.
    wrapped = F.from_json(F.concat(F.lit("["), stripped, F.lit("]")), "array<array<string>>", _JSON_OPTIONS)
    whole = (F.startswith(stripped, F.lit("[")) & F.endswith(stripped, F.lit("]"))
             & (F.size(wrapped) == 1))
    # The string reader would turn numbers, booleans, nulls and nested
    # values into text; read as VARIANT, every element must be a string.
    typed = F.from_json(stripped, "array<variant>", _JSON_OPTIONS)
    strings_only = F.forall(typed, lambda x: F.schema_of_variant(x) == "STRING")
    return F.when(F.coalesce(whole & strings_only, F.lit(False)), arr)


# The default judge prompt. It states the reply's fields, then what each catalogue
# category means for the verdict, and ends with the list. Doubled braces stand for
# literal braces; {products} is filled in.
DEFAULT_PROMPT_TEMPLATE = """Return a JSON object with three fields and no other text:
  outliers    array of strings, each spelled as in the list
  is_outlier  1 when outliers has an entry, otherwise 0
  reason      one sentence

The list at the end holds everything one supplier sold to a power grid company. An entry is an outlier when its product group is "off_domain": leisure or household goods that no substation, line crew, depot or office would order. The groups "electrical", "maintenance", "safety", "civil", "it", "office" and "transport" are all in order, and so is an entry too vague to place.

List: dielectric safety boots medium; karaoke system; freight charge per week
{{"outliers": ["karaoke system"], "is_outlier": 1, "reason": "A karaoke system is a leisure good."}}

List: current transformer 33kV; toner cartridge monthly
{{"outliers": [], "is_outlier": 0, "reason": "Both groups are regular purchases."}}

List, one entry per line:
{products}
"""

PLACEHOLDER = "{products}"


def split_template(template: str) -> tuple[str, str]:
    """Split a template at its single ``{products}`` placeholder and turn
    doubled braces into literal ones, so the items are inserted verbatim."""
    if template.count(PLACEHOLDER) != 1:
        raise ValueError("the prompt template must hold {products} exactly once")
    head, tail = template.split(PLACEHOLDER)

    def unescape(s: str) -> str:
        return s.replace("{{", "{").replace("}}", "}")

    return unescape(head), unescape(tail)


def render_prompt(products: Column | str, template: str = DEFAULT_PROMPT_TEMPLATE) -> Column:
    """The prompt for a product list: non-NULL items, one per line, in order."""
    head, tail = split_template(template)
    p = F.col(products) if isinstance(products, str) else products
    items = F.array_join(F.filter(p, lambda x: x.isNotNull()), "\n")
    return F.concat(F.lit(head), F.coalesce(items, F.lit("")), F.lit(tail))
