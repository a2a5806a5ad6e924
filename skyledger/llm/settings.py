"""Production settings and input table helpers for the corpus jobs."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.batches import configure_arrow_batch_size
from skyledger.llm.mixing import MixLevel, MixConfig
from skyledger.llm.url_filter import ALLOW, BLOCK, SiteRule

TOKENIZER_FILE = "byte_bpe_50k.json"

SITE_RULES = (
    SiteRule(ALLOW, "com"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)

# Documents have no domain column, so it is derived from their source. Unlisted sources are web crawls.
DOMAIN_SOURCES = {
    "reference": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7", "src8"),
}
DEFAULT_DOMAIN = "web"

TRAINING_MIX = MixConfig(
    levels=(
        MixLevel("domain", {DEFAULT_DOMAIN: 0.55, "news": 0.25, "reference": 0.2}),
        MixLevel("lang", {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}, default=0.05),
        MixLevel("source"),
    ),
    share=0.8,
    max_epochs=2,
    seed=42,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(directory: str | None = None) -> str:
    """Return the production tokenizer's URI in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    A directory without a URI scheme is treated as a local path.
    """
    directory = directory or os.environ["TOKENIZER_DIR"]
    return f"{directory if ':/' in directory else 'file:' + os.path.abspath(directory)}/{TOKENIZER_FILE}"


def held_out() -> Column:
    """Flag the 25% of documents held out from all model training. Rows with a null id are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(True)
    )


def with_domain(docs: DataFrame) -> DataFrame:
    domain_exprs = (
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return docs.withColumn("domain", F.coalesce(*domain_exprs, F.lit(DEFAULT_DOMAIN)))
