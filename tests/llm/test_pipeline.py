"""Every stage of the corpus pipeline takes effect, and leaves other documents as they are."""

import os

import corpus_pipeline
from roamlytics.llm import decontaminate
from roamlytics.llm.storage import saved
from roamlytics.sources.tables import read_table


def test_stages_take_effect(spark, sf_small, tmp_path):
    stored = read_table(spark, sf_small, "documents")
    item = max((r.text or "" for r in read_table(spark, sf_small, "benchmark").collect()), key=len)
    # Made-up sentences, different in each document; the secret is made up as well.
    plain = [" ".join(f"the {a} and the {b}{k} were not in the house" for a, b in zip("river street morning garden window".split(), "dog letter song road tree".split()))
             for k in range(5)]
    texts = [plain[0], plain[0], f"{plain[1]} {item} {plain[1]}", f"{plain[2]} password=Zx81kQ0pL7vw {plain[2]}", None, "", "?!", plain[3], plain[3] + " again"]
    planted = [(-1 - k, t, "en", "made-up", None) for k, t in enumerate(texts)]
    made = spark.createDataFrame(planted, "doc_id long, text string, lang string, source string, n_chars long").select(stored.columns)
    docs = stored.unionByName(made)
    left, outputs = docs, {}
    for name, stage in corpus_pipeline.STAGES:
        left = saved(stage(spark, left, sf_small), name.replace(" ", "-"))
        outputs[name] = {r.doc_id: r.text for r in left.collect()}
        assert left.columns == docs.columns + ["copy"] * (name == "source mixing")
    languages, distinct, clean, masked, mixed = outputs.values()
    assert {k for k in languages if k < 0} == {-1, -2, -3, -4, -8, -9}
    assert len({-1, -2} & distinct.keys()) == 1 == len({-8, -9} & distinct.keys()) and {-3, -4} <= distinct.keys()
    assert -3 in distinct and -3 not in clean and clean.items() <= distinct.items()
    assert masked.keys() == clean.keys() and "Zx81kQ0pL7vw" in clean[-4] and "Zx81kQ0pL7vw" not in masked[-4]
    assert masked[-4].startswith(plain[2]) and masked[-4].endswith(plain[2])
    assert mixed and mixed.items() <= masked.items()
    assert decontaminate.find_leaks(left, read_table(spark, sf_small, "benchmark")).isEmpty()

    folder = str(tmp_path)
    for name, frame in (("documents", docs.where("false")), ("benchmark", read_table(spark, sf_small, "benchmark"))):
        frame.write.parquet(os.path.join(folder, f"{name}.parquet"))
    assert corpus_pipeline.run(spark, folder).isEmpty()
