"""Models are judged on texts they have not seen."""

import math
import random
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from rows import documents, odd_texts

from runnel.llm import language_id, maxent, page_text


def held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 7 == 2


def test_token_scores(spark):
    texts = [*odd_texts(), "a\0b \0 c", "A\0B"]
    rows = maxent.score_documents(documents(spark, texts), held_out()).collect()
    tokens = {k: (t or "").encode().lower().split() + [None] for k, t in enumerate(texts)}
    counts = Counter(w for k, own in tokens.items() if zlib.crc32(str(k).encode()) % 7 != 2 for w in own)
    total, words = sum(counts.values()), len(counts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + words + 1)) for w in own), rel_tol=1e-9)


def test_chances_of_all_classes_add_up_to_one():
    rng = np.random.default_rng(1)
    table = rng.normal(size=(1024, maxent.WAYS)).astype(np.float32)
    counts = rng.integers(1, 50, maxent.CLASSES).astype(float)
    every = np.arange(maxent.CLASSES)
    for before in (5, 6):
        context = [np.full(len(every), before + k, np.uint64) for k in range(3)]
        chance = 10 ** maxent.log_chances(table, maxent.class_frequencies(counts), context, every)
        assert math.isclose(chance.sum(), 1, rel_tol=1e-4)
    plain = 10 ** maxent.log_chances(np.zeros_like(table), maxent.class_frequencies(counts), context, every)
    assert np.allclose(plain, counts / counts.sum(), rtol=1e-4)


def test_context_tells_words_of_a_class_apart(spark):
    ends = ["ka", "lo", "mi", "nu"]  # made up: words with the same end share their outer classes
    words = [(f"cue{k}", f"w{k}{ends[k % 4]}") for k in range(16)]
    rng = random.Random(5)
    good = [" ".join(w for _ in range(40) for w in rng.choice(words)) for _ in range(400)]
    wrong = [(cue, words[(k + 4) % 16][1]) for k, (cue, _) in enumerate(words)]
    swapped = [" ".join(w for _ in range(40) for w in rng.choice(wrong)) for _ in range(40)]
    docs = documents(spark, good + swapped)
    rows = {r.doc_id: r.score for r in maxent.score_documents(docs, F.col("doc_id") >= 360).collect()}
    assert min(rows[k] for k in range(360, 400)) > max(rows[k] for k in range(400, 440))


def test_context_improves_scores_of_unseen_texts(spark):
    rng = random.Random(2)
    pairs = [(f"first{k}x{'abcdefgh'[k % 8]}", f"then{k}y{'ijklmnop'[k % 8]}") for k in range(40)]  # made up: each word calls for its partner
    texts = [" ".join(w for _ in range(60) for w in rng.choice(pairs)) for _ in range(300)]
    rows = [r for r in maxent.score_documents(documents(spark, texts), held_out()).collect() if r.held_out]
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows) + 20 * len(rows)


def test_languages(spark):
    rng = random.Random(3)
    parts = {"aa": ["tha", "ing", "er", "ou"], "bb": ["eau", "ent", "que", "é"]}  # made-up languages
    text = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(n))
    labelled = spark.createDataFrame([(lang, text(lang, 50)) for lang in parts for _ in range(60)] + [(None, "x"), ("aa", None)], "lang string, text string")
    models = language_id.learn(labelled)
    unseen = [(lang, text(lang, n)) for lang in parts for n in (3, 10, 200) for _ in range(20)]
    named, score, accepted = models.predict([t for _, t in unseen])
    assert named == [lang for lang, _ in unseen] and accepted.all() and (score > 0.5).all() and (score <= 1).all()
    named, score, accepted = models.predict([None, "", "12 ... !", "яжщ юфц хчш " * 20])
    assert named[:3] == ["und"] * 3 and not accepted.any() and not score[:3].any()


def test_unseen_texts_of_rare_languages_stay(spark):
    rng = random.Random(4)
    parts = {"aa": ["tha", "ing", "er", "ou"], "bb": ["eau", "ent", "que", "é"]}  # made-up languages
    text = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(n))
    for few in (1, 3, 10, 60):
        labelled = [("aa", text("aa", 50)) for _ in range(200)] + [("bb", text("bb", 50)) for _ in range(few)]
        models = language_id.learn(spark.createDataFrame(labelled, "lang string, text string"))
        named, _, accepted = models.predict([text("bb", 100) for _ in range(50)])
        assert set(named) == {"bb"} and accepted.all()


def test_labelled_texts_of_a_few_letters(spark):
    models = language_id.learn(spark.createDataFrame([("aa", "ab"), ("bb", "c"), ("aa", "")], "lang string, text string"))
    named, _, accepted = models.predict(["ab", "c", "a long text", None])
    assert named[0] == "aa" and set(named[1:3]) <= {"aa", "bb"} and named[3] == "und" and accepted.tolist() == [True] * 3 + [False]


def test_page_text(spark):
    # pages made up for the test
    page = "<html><head><title>T</title><script>x='</p>'</script></head><body><nav><a href=/>Home</a></nav>{}<footer>Foot</footer></body></html>"
    article = "<article><h1>A &amp; B</h1><p>One  long\nsentence.<p>Two <b>bold</b>.{}</article>"
    rows = [(k, f"u{k}", page.format(article.format(""))) for k in range(50)]
    rows += [(50, None, None), (51, "u", ""), (52, "u", page.format(article.format('<div class="comments"><p>I like this very much.</p></div>')))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract(pages, page_text.learn(pages)).collect()}
    text = "A & B\n\nOne long sentence.\n\nTwo bold."
    assert found == {k: text for k in range(50)} | {50: "", 51: "", 52: text}


def test_page_text_without_article_markup(spark):
    # pages made up for the test
    page = "<html><head><title>T</title></head><body><nav><ul><li><a href=/>Home</a></li></ul></nav><div class=ad>Buy this now.</div>{}<footer>Foot</footer></body></html>"
    text = [" ".join(["One sentence follows another."] * k) for k in (12, 20)]
    parts = f"<h1>Title</h1><p>{text[0]}</p><p>{text[1]}</p>"
    marked = [(k, "u", page.format(f"<article>{parts}</article>")) for k in range(50)]
    plain = [(k, "u", page.format(form)) for k, form in enumerate([f"<div>{parts}</div>", parts, f"<div><div>{parts}</div></div>"])]
    pages = lambda rows: spark.createDataFrame(rows, "page_id long, url string, html string")
    found = [r.text for r in page_text.extract(pages(plain), page_text.learn(pages(marked))).collect()]
    assert found == ["\n\n".join(["Title", *text])] * 3
