"""Page languages where text, markup and host disagree. Both languages and all pages are made up for the test."""

import random

from playerpulse.llm import language


def _text(rng, lang, words):
    ends = {"aa": ["ario", "ento", "ilia"], "bb": ["schk", "wrtz", "ngst"]}[lang]
    return " ".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") + rng.choice(ends) for _ in range(words))


def test_evidence_is_weighed_together(spark):
    rng = random.Random(5)
    docs = [(i, lang, _text(rng, lang, 80)) for i, lang in enumerate(["aa", "bb"] * 60)]
    model = language.train_text_model(spark.createDataFrame(docs, "doc_id long, lang string, text string"))

    def page(lang, words, host, declared):
        return f"https://{host}/x", f'<html lang="{declared}"><p>{_text(rng, lang, words) if words else ""}</p></html>'

    usual = [page(lang, 60, f"news.{lang}", lang) for lang in ("aa", "bb") for _ in range(40)]
    cases = {"a long text outweighs its markup": (page("aa", 200, "other.com", "bb"), "aa"),
             "without text, markup and host decide": (page("aa", 0, "news.bb", "bb"), "bb"),
             "without text and markup, the host decides": (("https://news.aa/y", None), "aa")}
    pages = usual + [p for p, _ in cases.values()] + [(None, None), ("no address", "<script>" + "a" * 1000)]
    table = spark.createDataFrame([(i, *p, "x") for i, p in enumerate(pages)], "page_id long, url string, html string, lang string")
    rows = {r["page_id"]: r for r in language.identify_languages(table, model).collect()}
    assert len(rows) == len(pages)
    assert all(rows[i]["lang"] == ("aa" if i < 40 else "bb") for i in range(80))
    for i, (name, (_, expected)) in enumerate(cases.items(), 80):
        assert rows[i]["lang"] == expected, name
    assert language.identify_languages(table.limit(0), model).collect() == []
