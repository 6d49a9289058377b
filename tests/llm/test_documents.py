import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chequered.llm.language import UNKNOWN, detect_languages, learn_languages
from chequered.llm.line_rules import judge_documents
from chequered.llm.main_text import extract_pages, main_text_of
from chequered.llm.quality_votes import learn_quality, score_documents
from chequered.llm.sampling import lowest_hashes
from chequered.llm.sharding import assign_shards, rendezvous_shard


def _counts(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if seen[window] > 1:
            covered.update(range(i, i + 5))
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(covered))


def test_counts_equal_brute_force(documents, odd_rows):
    draw = random.Random(2)
    texts = ["".join(draw.choice("ab c\n\t|é") for _ in range(draw.randint(0, 300))) for _ in range(60)]
    docs = documents([*odd_rows, *enumerate(texts, 100)])
    rows = judge_documents(docs).select("doc.text", "doc.kept", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                        "n_repeat_words").collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert tuple(row)[2:] == _counts(row.text) and row[1] == "own"


def test_lines_are_cleaned_before_the_verdict(documents):
    prose = "This is a plain sentence, long enough to keep in any case."
    more = "Here are some other words that tell the rest of it."
    docs = documents([(1, prose + "\nHome | About | Contact\nAll rights reserved.\n" + more),
                      (2, "Home | News | Sport | Shop\n" * 3 + prose), (3, "WHAT A GREAT OFFER THIS IS FOR YOU TODAY, BUY!")])
    rows = {r.doc.doc_id: r for r in judge_documents(docs).collect()}
    assert rows[1].kept and rows[1].clean_text == prose + "\n" + more
    assert not rows[2].kept and not rows[3].kept
    assert [r.doc_id for r in judge_documents(docs).where("kept").select("doc.doc_id").collect()] == [1]


def test_sentences_with_a_boilerplate_phrase_and_a_short_last_line_stay(documents):
    text = ("Please log in to the server and start the job.\nThe use of terms of service in contracts is old.\nIt works well"
            "\nSign up\nYours truly")
    row = judge_documents(documents([(1, text)])).first()
    assert row.clean_text.split("\n") == text.split("\n")[:2] + ["Yours truly"] and row.kept


@pytest.mark.parametrize("limit", [1, 40, 5000])
def test_sample_has_the_lowest_hashes_of_each_group(spark, limit):
    rows = spark.range(3000).selectExpr("IF(id % 50 = 0, NULL, id % 2900) AS doc_id", "IF(id % 100 = 1, 'few', 'many') AS kind",
                                        "xxhash64(IF(id % 50 = 0, NULL, id % 2900)) AS hash")
    found, want = lowest_hashes(rows, "kind", limit).collect(), rows.collect()
    for kind in ("few", "many"):
        hashes = sorted(r.hash for r in want if r.kind == kind)
        assert sorted(r.hash for r in found if r.kind == kind) == hashes[:limit]


def test_learning_from_nothing(documents):
    docs = documents([(1, "Some text."), (2, None)])
    assert {(r.lang_pred, r.score) for r in detect_languages(docs, learn_languages(docs.where("false"))).collect()} == {("und", 0.0)}
    labels = docs.selectExpr("doc_id", "1 AS quality").where("false")
    assert {r.score for r in score_documents(docs, learn_quality(docs, labels)).collect()} == {0.0}


def test_shards(spark, documents, odd_rows):
    docs = documents([*odd_rows, *((i, f"text {i}") for i in range(100, 1100))])
    rows = assign_shards(docs, [1.0] * 5).collect()
    for shard in range(5):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert all(r.grown_shard in (r.shard, 5) for r in rows) and any(r.grown_shard == 5 for r in rows)
    text = next(t for i, t in odd_rows if i == 5)
    row = next(r for r in rows if r.doc_id == 5)
    assert (row.size, row.text_crc32) == (len(text.encode()) + 8, zlib.crc32(text.encode()))
    share = spark.range(20000).select(rendezvous_shard(F.col("id"), [1.0, 3.0]).alias("s")).where("s = 1").count()
    assert abs(share / 20000 - 0.75) < 0.02
    with pytest.raises(ValueError):
        rendezvous_shard(F.col("id"), [])


def test_main_text(spark):
    page = """<html><body><div id="cookie-notice">We use cookies, ok?</div><header><h1>Site</h1></header>
      <div class="content"><h1>Title &amp; more</h1><div class="post"><p>First, a <a href=x>link</a>
      here.<p>Second&nbsp;one, ok.<form><p>email</p></form></div><div class="comments"><p>Nice, very, nice, post</p></div>
      </div><div class="sidebar"><p>Side, a, b, c</p></div><footer>end</footer>"""
    assert main_text_of(page) == "Title & more\nFirst, a link here.\nSecond one, ok."
    pages = spark.createDataFrame([(1, "u", page), (1, "u", page), (None, None, None), (3, "v", ""), (4, "w", "just text"),
                                   (5, "x", "<div>" * 3000 + "deep")], "page_id long, url string, html string")
    assert sorted((r.page_id or 0, r.text, r.n_chars) for r in extract_pages(pages).collect())[0] == (0, "", 0)
    assert [main_text_of(t) for t in ("just text", "<div>" * 3000 + "deep", "<p>a<p>b")] == ["just text", "deep", "a\nb"]


def test_text_beside_the_best_container_is_kept():
    lead, end = ("This %s stands beside the other paragraphs, and it tells a part of the story as well." % w for w in ("lead", "end"))
    story = [f"Paragraph {i}, which is long enough, has commas, and tells more of the story than others." for i in range(8)]
    inner = "".join(f"<p>{p}</p>" for p in story)
    links = "<p><a href=x>More news, from here, and from there</a> <a href=y>and from everywhere else in the world</a></p>"
    for before, after in ((f"<p>{lead}</p>", f"<pre>{end}</pre>"), (f"<section><p>{lead}</p></section>", f"<blockquote>{end}</blockquote>")):
        for page in (f"<div>{before}<div>{inner}</div>{links}{after}</div>", f"<div>{before}<div><div>{inner}</div></div>{after}</div>"):
            assert main_text_of(f"<body>{page}<ul><li><a href=z>Home</a></ul></body>").split("\n") == [lead, *story, end]


def test_names_do_not_take_words_or_sections_out_of_the_article():
    prose = "<p>This is a long paragraph of the article, with commas, words and a full stop at its very end.</p>"
    page = lambda more: main_text_of(f"<nav>Home</nav><article>{prose * 3}{more}</article><footer>F</footer>").split("\n")[3:]
    assert page('<p>The <a class="popup">derivative</a> is <span class="notice">never</span> <math><mn>0</mn></math></p>') == [
        "The derivative is never 0"]
    assert page('<h2 id="related-work">Related work</h2><ul><li class="skip">Skip a stitch</li></ul>') == ["Related work", "Skip a stitch"]
    assert len(page(f'<section id="related-work"><h2>Related work</h2>{prose}</section>')) == 2
    assert page('<div><a class="share">Tweet <b>this</b></a> <span class="ad">Ad</span></div>') == []
    assert page(f'<section id="comments">{prose}</section><div class="newsletter">{prose}</div>') == []


def test_names_and_forms_do_not_remove_the_article():
    story = [f"Paragraph {i}, which is long enough, has commas, and tells more of the story than others." for i in range(4)]
    inner = "".join(f"<p>{p}</p>" for p in story) + "<div class=share><p>Share this with all of your friends.</p></div>"
    talk = "<div class=comments>" + "<article class=comment><p>I have read this, and I do not agree at all.</p></article>" * 40 + "</div>"
    for start, stop in (('<article class="post category-social">', "</article>"), ('<div class="content no-sidebar">', "</div>"),
                        ('<div id="search-history">', "</div>"), ("<form action=x>", "</form>"),
                        ('<div class="post no-comments">', "</div>")):
        assert main_text_of(f"<body>{start}{inner}{stop}<div class=sidebar><p>Some other text.</p></div>").split("\n") == story
    assert main_text_of(f"<body><article>{inner}</article>{talk}").split("\n") == story
    assert main_text_of(f"<body><div>{inner}</div>{talk.replace('article', 'div')}").split("\n") == story


@pytest.fixture(scope="module")
def small_tables(spark, data_root):
    return {name: spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("documents", "labels")}


def test_language_of_held_out_documents(documents, odd_rows, small_tables):
    docs = small_tables["documents"]
    model = learn_languages(docs.where("doc_id % 4 != 0"))
    rows = detect_languages(docs.where("doc_id % 4 = 0"), model).join(docs, "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in rows) > 0.95 * len(rows)
    assert sum(r.rejected for r in rows) < 0.02 * len(rows)
    odd = detect_languages(documents([*odd_rows, (30, "123 !?")]), model).collect()
    assert {r.doc_id for r in odd if r.lang_pred == UNKNOWN} == {None, 1, 2, 4, 30}
    assert all(r.rejected for r in odd if r.doc_id in (1, 2, 4, 30, 7))


def test_foreign_texts_are_rejected_by_a_model_of_short_texts(documents, small_tables):
    short = small_tables["documents"].where("lang = 'en'").withColumn("text", F.substring("text", 1, 400))
    model = learn_languages(short)
    foreign = "Съешь же ещё этих мягких французских булок, да выпей чаю. "
    rows = detect_languages(documents([(1, foreign * 3), (2, foreign * 40), (3, foreign * 800)]), model).collect()
    assert all(r.rejected for r in rows)
    assert detect_languages(short, model).where("rejected").count() < 0.02 * short.count()


def test_quality_of_held_out_documents(documents, odd_rows, small_tables):
    docs, labels = small_tables["documents"], small_tables["labels"]
    model = learn_quality(docs, labels.where("doc_id % 4 != 0"))
    rows = score_documents(docs, model).join(labels.where("doc_id % 4 = 0"), "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) > 0.9 * len(rows)
    odd = score_documents(documents(odd_rows), model).collect()
    assert len(odd) == len(odd_rows) and all(0 <= r.score <= 1 for r in odd)


def test_pipeline_on_odd_and_empty_tables(spark, documents, odd_rows, scratch_dir):
    prose = ["The weather was fine that day, and everybody went out for a long walk near the old river.",
             "Later they cooked soup, told stories of their travels, and listened to a radio play until midnight came."]
    spark.createDataFrame([(1, prose[1]), (2, "The weather"), (3, "fine")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = documents([*odd_rows, (50, prose[0]), (51, prose[0]), (52, prose[1]), (53, None)])
    for rows, want in ((docs, {50}), (docs.where("false"), set())):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            rows = stage(spark, rows, scratch_dir)
            assert rows.columns == docs.columns
        last = corpus_pipeline.STAGES[-1][1](spark, rows, scratch_dir).collect()
        assert {r.doc_id for r in last} == want
