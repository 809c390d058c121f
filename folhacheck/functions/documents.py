"""Parsing of declared XML event documents with Spark's ``from_xml``.

Each document kind gets a schema that models exactly the paths the jobs read;
every level that may repeat is an array so that shredding can flatten it. The
parse runs in the JVM (no Python worker), and documents that are not
well-formed land in ``_corrupt_record`` instead of failing the job.

Namespaces: jobs read documents namespace-blind by default (a default
namespace or a prefixed root reads the same as a plain one). The strict
variant keeps only documents whose root carries no namespace at all, which is
decided from the root tag text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"

_DESC_FOLHA = "array<struct<tpDesc:string,instFinanc:string,nrDoc:string,cnpjDescFolha:string,observacao:string>>"
_ITEM = f"struct<codRubr:string,vrRubr:string,descFolha:{_DESC_FOLHA}>"

_PAY_ROOT = (
    "evtRemun struct<ideTrabalhador:struct<cpfTrab:string>,"
    "dmDev:array<struct<infoPerApur:struct<ideEstabLot:array<struct<nrInsc:string,"
    "remunPerApur:array<struct<matricula:string,itensRemun:array<" + _ITEM + ">>>>>>>>>"
)
PAY_SCHEMA = f"{_PAY_ROOT}, {CORRUPT} string"

_TERMINATION_ROOT = (
    "evtDeslig struct<ideVinculo:struct<cpfTrab:string,matricula:string>,"
    "infoDeslig:struct<sucessaoVinc:struct<tpInsc:string,nrInsc:string>,"
    "verbasResc:struct<dmDev:array<struct<infoPerApur:struct<ideEstabLot:array<struct<nrInsc:string,"
    "detVerbas:array<struct<codRubr:string,vrRubr:string,"
    "descFolha:array<struct<instFinanc:string,nrDoc:string>>>>>>>>>>>>"
)
TERMINATION_SCHEMA = f"{_TERMINATION_ROOT}, {CORRUPT} string"

_FUND_BASE_ROOT = (
    "evtBasesFGTS struct<ideTrabalhador:struct<cpfTrab:string>,"
    "infoFGTS:struct<ideEstab:array<struct<nrInsc:string,ideLotacao:array<struct<"
    "infoTrabFGTS:array<struct<matricula:string,"
    "eConsignado:array<struct<instFinanc:string,nrContrato:string,vreConsignado:string>>>>>>>>>>"
)
FUND_BASE_SCHEMA = f"{_FUND_BASE_ROOT}, {CORRUPT} string"

# Pay, termination and fund-base documents in one schema: a job that reads
# several kinds parses each document once, and each fills only its own root.
DECLARATIONS_SCHEMA = f"{_PAY_ROOT}, {_TERMINATION_ROOT}, {_FUND_BASE_ROOT}, {CORRUPT} string"

TOTALS_SCHEMA = (
    "evtCS struct<ideEvento:struct<indApuracao:string>,"
    "infoCS:struct<ideEstab:array<struct<nrInsc:string,ideLotacao:array<struct<"
    "basesRemun:array<struct<basesCp:array<struct<vrSalFam:string,vrSalMat:string>>>>>>>>,"
    "infoCRContrib:array<struct<tpCR:string,vrCR:string,vrCRSusp:string>>>>"
    f", {CORRUPT} string"
)

# Smallest schema: enough to let the parser read the whole text and report
# whether it is well formed.
WELLFORMED_SCHEMA = f"{CORRUPT} string"

_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
}

# Root tag of a document after an optional XML declaration, comments and a
# document type declaration (whose internal subset is skipped, never expanded).
_ROOT_TAG = (
    r"(?s)^\s*(?:<\?xml[^>]*\?>\s*)?(?><!--.*?-->\s*)*"
    r"(?:<!DOCTYPE[^\[>]*(?:\[[^\]]*\])?\s*>\s*)?(?><!--.*?-->\s*)*"
    r"<([A-Za-z_][\w.\-]*(?::[A-Za-z_][\w.\-]*)?)([^>]*)>"
)


def parse(content: str | Column, schema: str) -> Column:
    """Parse XML text into a struct; malformed text sets ``_corrupt_record``."""
    c = F.col(content) if isinstance(content, str) else content
    return F.from_xml(c, schema, _OPTIONS)


def with_parsed(df: DataFrame, schema: str, content: str = "Content", alias: str = "doc",
                keep_bad: bool = False, strict: str | None = None) -> DataFrame:
    """Add the parsed document as ``alias``, keeping only well-formed ones
    unless ``keep_bad``. Text after the root element makes a document malformed.

    ``strict`` names the column that identifies a document: the job then stops
    at a malformed one and says which it is.

    The parse is produced by a generator over a one-element array, which the
    optimizer treats as a boundary: filters and projections on the parsed
    value then reuse it instead of substituting the parse expression (and so
    parsing the text again) at every reference.
    """
    whole = F.when(ends_with_root(content), F.col(content)).otherwise("<")  # a lone bracket is malformed
    out = df.select("*", F.explode(F.array(parse(whole, schema))).alias(alias))
    if strict:
        stop = F.raise_error(F.concat(F.lit("malformed document: "), F.col(strict).cast("string")))
        return out.withColumn(alias, F.when(parsed_ok(F.col(alias)), F.col(alias)).otherwise(stop))
    return out if keep_bad else out.filter(parsed_ok(F.col(alias)))


def parsed_ok(doc: Column) -> Column:
    """True when the parsed document is well formed."""
    return doc.isNotNull() & doc[CORRUPT].isNull()


# What a document holds beside elements and their text; a name in there is no element.
_ASIDE = r"<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>|<!DOCTYPE[^\[>]*(?:\[[^\]]*\])?\s*>"
_ATTRIBUTES = r"""(?:\s(?:[^<>"'/]|/(?!>)|"[^"]*"|'[^']*')*+)?"""


def ends_with_root(content: str | Column) -> Column:
    """True for text with nothing but blanks, comments and instructions after its root element.

    The parser stops at the end of the root, so this is read from the text: the
    root's first closing tag must be the end (an event document's root does not
    occur inside itself). Only text that fails this is searched without its
    comments and character data. Text without a root tag is left to the parser.
    """
    c = F.col(content) if isinstance(content, str) else content
    root = root_tag(c)

    def closed(text: Column) -> Column:
        at = F.call_function("instr", text, F.concat(F.lit("</"), root))
        return F.when(at > 0, F.substr(text, at).rlike(r"^</[^<>]*>\s*$"))

    # The usual document is recognised without a regular expression.
    usual = (c.startswith("<eSocial") & ~F.substring_index(c, ">", 1).endswith("/")
             & (F.call_function("instr", c, F.lit("</eSocial>")) == F.length(c) - len("/eSocial>")))
    plain = F.regexp_replace(c, f"(?s){_ASIDE}", "")
    return F.when(usual, True).when(root == "", True).when(closed(c), True).otherwise(F.coalesce(closed(plain), plain.rlike(r"/>\s*$")))


def well_formed(content: str | Column) -> Column:
    """True for text that parses and ends with its root element."""
    c = F.col(content) if isinstance(content, str) else content
    return parsed_ok(parse(c, WELLFORMED_SCHEMA)) & ends_with_root(c)


def elements_named(content: str | Column, name: str) -> Column:
    """The elements of a well-formed document with a local name, at any depth, each as its own text.

    Names in comments, character data and instructions are no elements. Of
    elements within each other, only the outermost is returned.
    """
    c = F.col(content) if isinstance(content, str) else content
    tag = rf"(?:[\w.\-]+:)?{name}"
    body = rf"(?:[^<]++|{_ASIDE}|<(?!/{tag}\s*>))*+"
    found = F.regexp_extract_all(c, F.lit(rf"(?s){_ASIDE}|<{tag}{_ATTRIBUTES}(?:/>|>{body}</{tag}\s*>)"), F.lit(0))
    return F.when(c.contains(name), F.filter(found, lambda x: ~x.rlike("^<[!?]"))).otherwise(F.array().cast("array<string>"))


def most_within_a_child(content: str | Column, parent: str, name: str) -> Column:
    """The largest number of elements ``name`` directly within one child, whatever it is called, of an element ``parent``.

    The document's tags are read in order, so no schema is needed. The state
    holds the current depth, the depth of the open ``parent`` (0 outside of
    one), the number found in its current child, and the largest so far.
    """
    c = F.col(content) if isinstance(content, str) else content
    tags = F.regexp_extract_all(F.regexp_replace(c, f"(?s){_ASIDE}", ""), F.lit(rf"</?[\w.\-:]+{_ATTRIBUTES}/?>"), F.lit(0))

    def step(s: Column, tag: Column) -> Column:
        closing, level, called = tag.startswith("</"), s["depth"] + 1, F.regexp_extract(tag, r"([\w.\-]+)(?=[\s/>])", 1)
        n = F.when(level == s["parent"] + 1, 0).when((level == s["parent"] + 2) & (called == name), s["n"] + 1).otherwise(s["n"])
        inside = s["parent"] > 0
        within = F.when(inside & ~closing, n).otherwise(s["n"])
        stays = F.when(closing, F.when(s["depth"] == s["parent"], 0).otherwise(s["parent"])).when(~inside & (called == parent) & ~tag.endswith("/>"), level)
        return F.struct(F.when(closing, s["depth"] - 1).when(tag.endswith("/>"), s["depth"]).otherwise(level).alias("depth"),
                        stays.when(F.lit(True), s["parent"]).alias("parent"), within.alias("n"), F.greatest(s["most"], within).alias("most"))

    start = F.struct(*[F.lit(0).alias(k) for k in ("depth", "parent", "n", "most")])
    return F.aggregate(tags, start, step)["most"]


def root_tag(content: str | Column) -> Column:
    c = F.col(content) if isinstance(content, str) else content
    return F.regexp_extract(c, _ROOT_TAG, 1)


def root_local_name(content: str | Column) -> Column:
    return F.regexp_extract(root_tag(content), r"([^:]+)$", 1)


def root_has_namespace(content: str | Column) -> Column:
    """True when the root element is prefixed or declares a default namespace."""
    c = F.col(content) if isinstance(content, str) else content
    attrs = F.regexp_extract(c, _ROOT_TAG, 2)
    return root_tag(c).contains(":") | attrs.rlike(r"(^|\s)xmlns\s*=")


def document_check(content: str | Column) -> tuple[Column, Column]:
    """(Valid, Reason) for an event document.

    Valid: the text is well formed and its root local name is ``eSocial``.
    Reason: null when valid, else 'blank', 'malformed' or 'unexpected root'.
    """
    c = F.col(content) if isinstance(content, str) else content
    blank = c.isNull() | (F.trim(c) == "")
    ok = F.coalesce(well_formed(c), F.lit(False))
    root_ok = root_local_name(c) == "eSocial"
    reason = (
        F.when(blank, F.lit("blank"))
        .when(~ok, F.lit("malformed"))
        .when(~root_ok, F.lit("unexpected root"))
        .otherwise(F.lit(None).cast("string"))
    )
    return reason.isNull(), reason


def event_documents(events: DataFrame, contents: DataFrame, text_hint: str | None = None) -> DataFrame:
    """Event documents (ContentReferenceEnum 0) of the given events.

    ``events`` must carry ``Id`` plus whatever event columns the caller needs;
    they are kept and ``Content`` is added. ``text_hint`` is a literal every
    useful document of this kind contains: it is applied to the content table
    before the join so that only candidate text is shuffled.
    """
    docs = contents.filter(F.col("ContentReferenceEnum") == 0)
    if text_hint:
        docs = docs.filter(F.col("Content").contains(text_hint))
    docs = docs.select(F.col("ReferenceId").alias("Id"), "Content")
    return events.join(docs, "Id")
