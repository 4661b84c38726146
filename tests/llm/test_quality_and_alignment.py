"""The decision list, the conversation trie and the token alignment against brute force, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerscope.llm.importance_sampling import resample_by_importance
from ledgerscope.llm.prefix_trie import conversation_trie
from ledgerscope.llm.pretokens import byte_characters
from ledgerscope.llm.quality_rules import judge_texts, learn_decision_list, text_statistics
from ledgerscope.llm.token_alignment import _link_groups, align_tokenizers

WORD = r"[^\x20\x09-\x0D]+"


def prose(rng, n):
    return " ".join("".join(rng.choice("aeioubdklmnprst") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def statistics(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(covered)


def test_text_statistics_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "a b", "a b c a b c a b", "x\nx\n\nx \n x", "é漢 字#|<\x0b\x0c z", "a " * 30_000, prose(rng, 20_000)]
    texts += [" ".join(rng.choice("abcd") for _ in range(rng.randrange(60))) for _ in range(200)]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "id long, text string, n_words int")
    found = {r[0]: tuple(r)[1:] for r in text_statistics(df.drop("n_words"), "text").select(
        "id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()}
    assert found == dict(enumerate(map(statistics, texts)))


@pytest.fixture(scope="module")
def labelled(spark):
    """Clean prose, prose with an insult from a made-up list, and lines full of symbols."""
    rng = random.Random(8)
    rows = []
    for i in range(900):
        words = prose(rng, rng.randrange(60, 160)).split()
        kind = i % 9
        if kind == 0:
            words[rng.randrange(len(words))] = rng.choice(["zounds", "knavish"])
        if kind == 1:
            words = [w + rng.choice(["###", "$$", "%"]) for w in words]
        rows.append((i, " ".join(words), "x", True, int(kind > 1)))
    return spark.createDataFrame(rows, "doc_id long, text string, _id string, kept boolean, good int")


def test_decision_list_judges_unseen_texts(spark, labelled):
    labels = labelled.where("doc_id % 2 = 0").select("doc_id", F.col("good").alias("wanted"))
    judged = {r.doc_id: r for r in judge_texts(labelled, labels).collect()}
    unseen = [r for r in labelled.collect() if r.doc_id % 2]
    assert sum(judged[r.doc_id].kept == bool(r.good) for r in unseen) >= 0.97 * len(unseen)
    assert all(judged[r.doc_id].kept for r in unseen if r.good)
    learnt = learn_decision_list(labelled, labels)
    assert set(learnt.marked) == {"zounds", "knavish"} and [r[0].measure for r in learnt.rules[1:]] == ["marked_words"]


def test_decision_list_without_labels_or_texts(spark, labelled):
    few = spark.createDataFrame([(1, prose(random.Random(1), 60)), (1, None), (None, ""), (2, "a b c " * 40)], "doc_id long, text string")
    for labels in (spark.createDataFrame([], "doc_id long, wanted int"), spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, wanted int")):
        rows = judge_texts(few, labels).collect()
        assert sorted((r.doc_id or 0, r.base_failed, r.kept) for r in rows) == [(0, True, False), (1, False, True), (1, True, False), (2, True, False)]
    assert judge_texts(few.limit(0), labels).count() == 0


def trie(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    leaves, saved = {}, {}
    for k in sorted(members, key=len, reverse=True):
        leaves[k] = sum(leaves[x] for x in children[k]) or 1
        saved[k] = sum(saved[x] for x in children[k]) + ((len(members[k]) - 1) * len(re.findall(WORD, k[-1][1])) if k else 0)
        if k:
            children[k[:-1]].append(k)
    ends = lambda k: ",".join(str(c) for c in sorted(members[k]) if len(conversations[c]) == len(k))
    return sorted((min(m), len(k), min(members[k[:-1]]) if k else -1, len(m), len(children[k]), leaves[k], saved[k],
                   hashlib.sha256(ends(k).encode()).hexdigest()) for k, m in members.items())


@pytest.mark.parametrize("run_length", [1, 3, 10_000])
def test_trie_equals_brute_force_over_runs_and_tasks(spark, run_length):
    rng = random.Random(run_length)
    conversations = {c: tuple(("u", rng.choice(["a b", "c d e", ""])) for _ in range(rng.randrange(6))) for c in rng.sample(range(9999), 300)}
    conversations |= {c: (("u", "a b"),) * 40 for c in range(20_000, 20_060)}
    rows = [(c, None if not i else i, r, t or None, 5) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "u", "lost", 5)], "conv_id long, turn long, role string, text string, depth int")
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps small tasks apart
    try:
        found = conversation_trie(turns, every=every, run_length=run_length).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found) == trie(conversations)
    assert conversation_trie(turns.limit(0)).count() == 0


def alignment(texts, byte_level, sentence_model):
    import sentencepiece
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(byte_level), sentencepiece.SentencePieceProcessor(model_file=sentence_model)
    first.encode_special_tokens = True
    byte_of = {c: i for i, c in enumerate(byte_characters())}
    spell_a = lambda i: bytes(byte_of[c] for c in first.id_to_token(i))
    spell_b = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    linked, documents = [], Counter()
    for text in texts:
        a = [(i, spell_a(i)) for i in first.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, spell_b(i)) for i in second.encode(text)] if text else []
        spelt = b"".join(t for _, t in a) == b"".join(t for _, t in b) == f" {text}".encode()
        if not spelt:
            linked.append(None)
            continue
        upto = lambda tokens: [(i, sum(len(t) for _, t in tokens[:k + 1])) for k, (i, _) in enumerate(tokens)]
        a, b = upto(a), upto(b)
        shared = sorted({e for _, e in a} & {e for _, e in b})
        groups = [([i for i, e in a if s < e <= t], [i for i, e in b if s < e <= t]) for s, t in zip([0, *shared], shared, strict=False)]
        links = Counter((i, j) for x, y in groups for i in x for j in y)
        documents.update(links.keys())
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        linked.append((len(a), len(b), len(groups), links, hashlib.sha256(written.encode()).hexdigest()))
    most = defaultdict(int)
    for (i, _), n in documents.items():
        most[i] = max(most[i], n)
    return [(0, 0, 0, 0, 0, 0, "") if x is None else (
        *x[:3], sum(x[3].values()), sum(m for k, m in x[3].items() if documents[k] == most[k[0]]),
        sum(m * documents[k] for k, m in x[3].items()), x[4]) for x in linked]


@pytest.mark.parametrize("n_frequent", [1_000_000, 50])
def test_token_alignment_equals_brute_force(spark, n_frequent):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rng = random.Random(4)
    texts = [None, "", " ", "  a  b  ", "\n x ", "<|endoftext|> hi <s> <unk>", "▁a", "日本語のテキスト。" * 9, "\U0001df78's x", "a\x00b", "don't  stop",
             "x" * 900, "ab12 " * 200, "ﬁ ½ é", *(prose(rng, 40) for _ in range(20))]
    texts += texts[-3:]
    df = spark.createDataFrame([(7, t, 0, "") for t in texts], "doc_id long, text string, n_a int, doc string").repartition(3)
    found, links = align_tokenizers(df, "doc_id", "text", *files, n_frequent)
    assert sorted(tuple(r)[1:] for r in found.collect()) == sorted(alignment(texts, *files))
    assert links.where("n > 1").count() > 0 and links.groupBy("a").agg(F.count_if("best").alias("n")).where("n = 0").count() == 0
    assert align_tokenizers(df.limit(0), "doc_id", "text", *files)[0].count() == 0


def test_links_of_many_groups_at_once():
    rng = random.Random(6)
    groups = [([rng.randrange(9) for _ in range(n)], [rng.randrange(9) for _ in range(m)]) for n, m in ((1, 1), (3, 2), (30, 20), (1, 150), (2, 1), (12, 9))]
    a, b = (np.array([i for g in groups for i in g[side]], np.uint32) for side in (0, 1))
    links, times = _link_groups(a, b, *(np.array([len(g[side]) for g in groups]) for side in (0, 1)))
    found = Counter()
    for link, n in zip(links.tolist(), times.tolist(), strict=True):
        found[link >> 32, link & 0xFFFFFFFF] += n
    assert found == Counter((i, j) for x, y in groups for i in x for j in y)
    assert len(links) < 400  # equal tokens of a wide group are linked once


def test_importance_sampling_keeps_columns_with_its_own_names(spark, labelled):
    docs = labelled.select("doc_id", "text", F.col("doc_id").alias("id"), F.lit(9.0).alias("log_weight"))
    kept = resample_by_importance(docs, labelled.select("doc_id", F.col("good").alias("wanted")))
    assert kept.columns == ["doc_id", "text", "id", "log_weight"]
    assert kept.where("id = doc_id AND log_weight <= 0").count() == kept.count() > 0
