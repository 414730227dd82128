"""The corpus pipeline from documents to sequences."""

from pyspark.sql import functions as F

from corpus_pipeline import keep_good, keep_one_of_each, pack, remove_personal_data, run
from docweave.llm.packing import token_sequences
from docweave.llm.tokens import default_ranks_path, encoder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(letter, n=40):
    return " ".join(f"{letter}{i}" for i in range(n))


def test_rows_that_differ_only_in_which_column_is_null_all_stay(spark):
    rows = [(1, None, None, "en", 3), (1, None, "en", None, 3), (None, None, "en", "en", 3), (1, words("a"), "en", None, 3),
            (1, words("b"), None, "en", 3), (1, words("a"), None, "en", 3)]
    kept = keep_one_of_each(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert len(kept) == 5 and sum(r.text == words("a") for r in kept) == 1


def test_stages_keep_good_text_and_replace_personal_data(spark):
    good = ("The river runs slowly past the old mill. Nobody has worked there for many years, and the wheel is covered in moss. "
            "In spring the water rises to the door. ")
    # The address is made up for this test.
    mail = good + "Write to jane.doe@example.com about a visit."
    docs = spark.createDataFrame([(1, good, "en", "a", 0), (2, "$$ ## %% " * 30, "en", "a", 0), (3, mail, "en", "a", 0),
                                  (4, None, "en", "a", 0)], SCHEMA)
    kept = keep_good(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 3}
    clean = {r.doc_id: r for r in remove_personal_data(spark, kept, "").collect()}
    assert clean[1].text == good and "jane" not in clean[3].text and clean[3].n_chars == len(clean[3].text)


def test_run_packs_every_document_that_the_stages_keep(spark, tiny):
    packed = run(spark, tiny)
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    for stage in (keep_good, keep_one_of_each, remove_personal_data):
        docs = stage(spark, docs, tiny)
    encode = encoder(default_ranks_path()).encode
    expected = {r.doc_id: [*encode(r.text), 2] for r in docs.collect()}
    found = {}
    for r in packed.orderBy("doc_id", "piece").collect():
        found.setdefault(r.doc_id, []).extend(r.ids)
    assert found == expected
    assert token_sequences(packed).select(F.sum(F.size("ids"))).first()[0] == sum(map(len, expected.values()))


def test_an_empty_table_goes_through_every_stage(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for stage in (keep_good, keep_one_of_each, remove_personal_data, pack):
        assert stage(spark, docs, "").isEmpty()
