import re
from collections import Counter

from odd_rows import ODD_TEXTS, documents, random_texts
from strata.llm.line_rules import judge_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    text = text or ""
    words, seen, repeats = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        repeats += bool(WORD.search(line)) and line in seen
        seen.add(line)
    runs = Counter(zip(words, words[1:], words[2:]))
    inside = {i + j for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for j in range(3)}
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(inside), failed


def test_counts_equal_brute_force(spark):
    texts = ODD_TEXTS + random_texts(40, 1, vocabulary=6) + random_texts(60, 2, vocabulary=60)
    texts += ["\n".join(texts[20 + i : 30 + i]) + "\n" + texts[22 + i] + "\n \n\n \n" for i in range(60)] + ["|a| # <b> $%&*\r\n\r\n"]
    rows = {r.doc_id: r for r in judge_lines(documents(spark, texts, ("kept", "Clean_Text"))).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == brute(text), (i, text)
        assert not (r.kept and r.base_failed)
    assert judge_lines(documents(spark, texts).limit(0)).count() == 0


def test_failed_lines_go_and_prose_stays(spark):
    prose = [" ".join(random_texts(1, i, longest=9)[0].split() + ["ends", "here."]) for i in range(30)]
    menu, noise = "Home | News | About | Contact", "BUY!! NOW!! CHEAP!! STUFF!! HERE!!"
    mixed = "\n".join([*prose[:15], menu, noise, "Subscribe to our letter", prose[0], *prose[15:]])
    junk = "\n".join([prose[0], *(f"{i} | home | {i}a | news | {i}b" for i in range(40))])
    rows = judge_lines(documents(spark, ["\n".join(prose), mixed, junk])).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True, True, False]
    assert rows[0].clean_text == "\n".join(prose) == rows[1].clean_text and rows[0].lost_share == 0
    assert rows[2].clean_text == prose[0] + "\n"
