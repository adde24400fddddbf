"""Cross-parsing against a plain longest-match search, and held-out accuracy on made-up languages."""

from __future__ import annotations

import random

from ledgerline.llm import language


def test_automaton_phrases_are_longest_matches():
    rng = random.Random(3)
    learned = [rng.randint(0, 4) for _ in range(300)]
    table = language.substring_automaton(learned)
    held = "".join(map(str, learned))
    for _ in range(100):
        text = [rng.randint(0, 5) for _ in range(40)]
        state, phrases = 0, 1
        for code in text:
            step = int(table[state * language.CODES + code])
            phrases, state = phrases + (step & 1), step >> 1
        expected, match = 1, ""
        for code in map(str, text):
            if match + code in held:
                match += code
            else:
                expected, match = expected + 1, code if code in held else ""
        assert phrases == expected


def test_held_out_languages(spark, documents, tmp_path):
    rng = random.Random(9)
    syllables = {"en": ["the", "ing", "er", "on"], "fr": ["eau", "ique", "lé", "on"], "xx": ["шо", "ка", "ти"]}

    def text(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(8, 300)))

    rows = [(i, text(lang), lang) for i in range(150) for lang in [rng.choice(list(syllables))]]
    odd = [(500, None, "en"), (501, "", None), (502, "123 %%% 4", "fr"), (503, text("fr"), None), (504, "漢字", None)]
    documents(rows + odd).write.parquet(f"{tmp_path}/documents.parquet")
    out = {r.doc_id: r for r in language.document_languages(spark, str(tmp_path)).collect()}
    held_out = [(i, lang) for i, _, lang in rows if out[i].held_out]
    assert len(held_out) > 10 and all(out[i].lang_pred == lang for i, lang in held_out)
    assert [out[i].lang_pred for i in (500, 501, 502)] == ["und"] * 3 and out[503].lang_pred == "fr"
    assert out[504].lang_pred in syllables and all(0 <= r.score <= 1 for r in out.values())


def test_no_labels_and_empty_tables(documents):
    frame = documents([(1, "some text", None)])
    model = language.fit_languages(frame)
    assert language.identify_languages(frame, model).first().predicted.lang == "und"
    assert language.identify_languages(documents([]), language.fit_languages(documents([]))).count() == 0


def test_shared_headers_and_large_alphabets(documents):
    rng = random.Random(2)
    letters = {"zh": [chr(0x4E00 + i) for i in range(300)], "ko": [chr(0xAC00 + i) for i in range(300)]}
    header = "the same english header stands first in all documents " * 7

    def text(lang):
        return "".join(rng.choices(letters[lang], k=800))

    labelled = [(i, header + text(lang), lang) for i in range(60) for lang in [("zh", "ko")[i % 2]]]
    model = language.fit_languages(documents(labelled))
    rows = [(i, text(("zh", "ko")[i % 2])) for i in range(20)]
    found = language.identify_languages(documents(rows), model).collect()
    assert all(r.predicted.lang == ("zh", "ko")[r.doc_id % 2] and r.predicted.score > 0.1 for r in found)
