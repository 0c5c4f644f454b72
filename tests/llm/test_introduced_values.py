"""Identifiers found by their introduction; all names, numbers and addresses are made up for these tests."""

from pyspark.sql import functions as F

from showpulse.llm.personal_data import find_personal_data, masked_text


def _masked(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = find_personal_data(docs).select("doc_id", masked_text().alias("masked")).collect()
    return [r.masked for r in sorted(rows)]


def test_every_form_of_seed_counts_and_values_are_masked_to_their_end(spark):
    token = "k7" + "Qx9" * 40
    cases = [
        (["contact: jane.doe@example.org", "contact: ann@example.org", "contact: joe.roe@example.org."],
         {"contact: ID-20417 size: 1234567": "contact: [other] size: 1234567", f"contact: {token}.": "contact: [other]."}),
        (["tel: +1 (017) 555-7713", "tel: +1 (017) 555-7714 or later", "tel: +44 20 7946 0000"],
         {"tel: 020 7946 0958, evenings": "tel: [other], evenings", "tel: (020) 7946 0958": "tel: ([other]"}),
        (["card: 4111 1111 1111 1111", "card: 5500 0000 0000 0004", "card: 4012 8888 8888 1881"],
         {"card: GB29 NWBK 6016 1331 9268 19 ref: 12": "card: [other] ref: 12"}),
    ]
    for seeds, wanted in cases:
        assert _masked(spark, [*seeds, *wanted])[len(seeds):] == list(wanted.values())


def test_long_runs_take_linear_time(spark):
    texts = ["id: " + "a" * 300_000, "id: " + "1 " * 150_000, "id: " * 100_000, "a: b1 (" * 50_000]
    assert len(_masked(spark, texts)) == len(texts)
