"""Values that must neither be cut short nor rounded twice, and documents that must not get lost."""

from decimal import Decimal

from pyspark.sql import functions as F

from folhacheck.functions import documents as D
from folhacheck.functions.text import lender_code
from folhacheck.plans import edits
from folhacheck.plans.loans import _round2


def test_long_lender_codes_stay_whole(spark):
    df = spark.createDataFrame([(7,), (123,), (1234,), (None,)], "c int")
    assert [r[0] for r in df.select(lender_code("c")).collect()] == ["007", "123", "1234", None]


def test_averages_are_rounded_once(spark):
    df = spark.createDataFrame([(Decimal("20098.99"), 20001), (Decimal("1.005") * 2, 2), (Decimal("-0.01"), 2), (Decimal("5"), 0)],
                               "a decimal(15,2), n long")
    # 20098.99 / 20001 is 1.0048992: rounding to more places first would not change it, 2.01 / 2 is exactly 1.005.
    got = [r[0] for r in df.select(_round2(F.col("a"), F.col("n"))).collect()]
    assert got == [Decimal("1.00"), Decimal("1.01"), Decimal("-0.01"), Decimal("0.00")]
    near = spark.createDataFrame([(Decimal("200999.95"), 200000)], "a decimal(15,2), n long")  # 1.00499975
    assert near.select(_round2(F.col("a"), F.col("n"))).first()[0] == Decimal("1.00")


def test_long_comment_before_the_root(spark):
    # A made-up document behind a comment of a million characters.
    text = "<!--" + "-x" * 500_000 + "--><!-- two --><eSocial xmlns='a'><b/></eSocial>"
    row = spark.createDataFrame([(text,)], "Content string").select(D.root_tag("Content"), D.root_has_namespace("Content")).first()
    assert tuple(row) == ("eSocial", True)


def test_unreadable_document_of_a_rewritten_event_stays(spark):
    # Made-up contents: event 1 has a good and a deliberately broken document.
    contents = spark.createDataFrame([(1, 0, "<eSocial><a/></eSocial>"), (1, 0, "<eSocial><a>"), (1, 1, "receipt"), (2, 0, "<eSocial/>")],
                                     "ReferenceId long, ContentReferenceEnum int, Content string")
    new = spark.createDataFrame([(1, "<eSocial><a/></eSocial>", "<eSocial><new/></eSocial>")], "ReferenceId long, was string, Content string")
    got = sorted(tuple(r) for r in edits.edited_contents(contents, new.withColumn("Old", edits.text_hash("was"))).collect())
    assert got == [(1, 0, "<eSocial><a>"), (1, 0, "<eSocial><new/></eSocial>"), (1, 1, "receipt"), (2, 0, "<eSocial/>")]
