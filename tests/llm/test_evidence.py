from __future__ import annotations

import logging

from pyspark.sql import functions as F

from graphloom.llm import personal_data


def test_every_text_counts_as_evidence(spark, caplog):
    # made-up numbers, half of them announced as phone numbers
    texts = spark.range(0, 50_000, 1, 8).select(F.format_string("%s 030 %07d", F.when(F.col("id") % 2 == 0, "phone").otherwise("order"), "id").alias("text"))
    held_out = texts.where(F.col("text").startswith("phone") & (F.pmod(F.xxhash64("text"), F.lit(2)) == 1)).count()
    with caplog.at_level(logging.INFO, logger=personal_data.log.name):
        personal_data.train(texts)
    assert caplog.records[-1].args[-1] == held_out
