from __future__ import annotations

from graphloom.llm import shingle_join


def test_texts_that_share_passages_only_leave_their_group(spark, monkeypatch):
    def words(name: str, n: int = 20) -> str:
        return " ".join(f"{name}w{i}" for i in range(n))

    # made-up texts: each shares a third with the next, and the last two are nearly equal
    texts = [" ".join([words(f"p{i}"), words(f"own{i}"), words(f"p{i + 1}")]) for i in range(12)]
    texts.append(texts[-1] + " end")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    keys = shingle_join.rare_keys(shingle_join.first_tokens(docs, 75), 75)
    groups = shingle_join.candidate_groups(keys).checkpoint()
    assert groups.groupBy("component").count().agg({"count": "max"}).first()[0] > 2

    monkeypatch.setattr(shingle_join, "LARGE_GROUP", 100)
    names = {r.name: r.doc_id for r in shingle_join.named_sets(docs).collect()}
    left = shingle_join.taken_apart(groups, shingle_join.whole_sets(docs), 75).collect()
    assert sorted(names[r.name] for r in left) == [11, 12]
    found = {r.doc_id: r.component_id for r in shingle_join.group_documents(docs).collect()}
    assert found == {i: min(i, 11) for i in range(13)}
