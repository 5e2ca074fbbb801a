"""The laws and held-out scores of the learned jobs' results, worked out in plain Python.

Each function takes a result's rows and the folder of its input tables, asserts the laws and returns the scores.
"""

import hashlib
import math
from collections import Counter, defaultdict
from itertools import accumulate, pairwise, product
from statistics import mean

import numpy as np
import pyarrow.parquet as pq

from tests import brute_force
from tests.test_learning import assert_single_rooted_tree, f1, treebank


def group_rows(rows: list[dict], key: str, order: str) -> dict:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[order]):
        groups[row[key]].append(row)
    return groups


def load_post_languages(data_dir: str) -> dict[tuple[str, str], str]:
    """The language of each usable pair of identifier and text."""
    declared = defaultdict(set)
    for post in pq.read_table(
        f"{data_dir}/posts.parquet", columns=["post_id", "lang", "message"]
    ).to_pylist():
        if (
            post["post_id"] is not None
            and post["message"] is not None
            and len(post["message"]) <= 1_000_000
        ):
            declared[str(post["post_id"]), post["message"]] |= (
                {post["lang"].lower()} if post["lang"] else set()
            )
    return {
        document: min(languages, default="und")
        for document, languages in declared.items()
    }


def enumerate_trees(n_words: int) -> list[tuple[int, ...]]:
    """Each word's head, from 0, in every tree with one root."""

    def is_tree(heads: tuple[int, ...]) -> bool:
        reached = set(heads)
        for _ in heads:
            reached = {heads[head] for head in reached}
        return len(reached) == 1

    return list(filter(is_tree, product(range(n_words), repeat=n_words)))


def tree_scores(rows: list[dict], data_dir: str) -> dict[str, float]:
    sentences = group_rows(rows, "sentence_id", "word_num")
    trees = {n: enumerate_trees(n) for n in range(1, 7)}
    judged = []
    for sentence in treebank(data_dir, "test"):
        words = sentences.pop(sentence["sentence_id"])
        heads = [word["predicted_head"] for word in words]
        scores = np.array([word["head_scores"] for word in words])
        assert_single_rooted_tree(heads, [word["predicted_relation"] for word in words])
        assert scores.shape == (len(words), len(words)) and np.isfinite(scores).all()
        totals = scores[
            range(len(words)), [np.array(heads) - 1, *trees.get(len(words), [])]
        ].sum(axis=1)
        assert totals[0] >= totals.max() - 1e-9
        for word, gold in zip(words, sentence["words"], strict=True):
            assert word["word"] == gold["form"]
            head = gold["head"] or word["word_num"]
            is_named = word["predicted_relation"].lower() == gold["deprel"]
            judged.append(
                (word["predicted_head"] == head, is_named, abs(head - word["word_num"]))
            )
    assert not sentences
    return {
        "heads": mean(right for right, _, _ in judged),
        "relations": mean(right and is_named for right, is_named, _ in judged),
        "distant heads": mean(
            [right for right, _, distance in judged if distance > 7] or [1]
        ),
    }


def tag_sequence_scores(rows: list[dict], data_dir: str) -> dict[str, float]:
    steps, after = Counter(), Counter()
    for sentence in treebank(data_dir, "train"):
        for previous, tag in pairwise(
            [None, *(word["upos"] for word in sentence["words"])]
        ):
            steps[sentence["lang"], previous, tag] += 1
            after[sentence["lang"], previous] += 1
    tags = sorted({tag for _, _, tag in steps})
    sentences = group_rows(rows, "sentence_id", "word_num")
    right = []

    def gain(lang: str, previous: str | None, tag: str, word: dict) -> float:
        transition = math.log(
            (steps[lang, previous, tag] + 1) / (after[lang, previous] + len(tags))
        )
        return transition + word["tag_scores"][tags.index(tag)]

    for sentence in treebank(data_dir, "test"):
        lang, best, previous, total = sentence["lang"], {None: 0.0}, None, 0.0
        for word, gold in zip(
            sentences.pop(sentence["sentence_id"]), sentence["words"], strict=True
        ):
            assert len(word["tag_scores"]) == len(tags) and all(
                map(math.isfinite, word["tag_scores"])
            )
            best = {
                tag: max(best[last] + gain(lang, last, tag, word) for last in best)
                for tag in tags
            }
            previous, total = word["predicted_upos"], total + gain(
                lang, previous, word["predicted_upos"], word
            )
            right.append(previous == gold["upos"])
        assert total >= max(best.values()) - 1e-7
    assert not sentences
    return {"tags": mean(right)}


def entity_span_scores(rows: list[dict], data_dir: str) -> dict[str, float]:
    sentences = group_rows(rows, "sentence_id", "last_word")
    wanted = []
    for sentence in treebank(data_dir, "test"):
        runs, words, best = sentences[sentence["sentence_id"]], sentence["words"], [0.0]
        for number, word in enumerate(words, 1):
            ending = [
                best[run["first_word"] - 1] + run["score"]
                for run in runs
                if run["last_word"] == number
            ]
            best.append(max([best[-1], *ending]))
            if word["entity_tag"].startswith("B-"):
                wanted.append(
                    [sentence["sentence_id"], word["entity_tag"][2:], number, number]
                )
            elif word["entity_tag"] != "O":
                wanted[-1][-1] = number
        for run in runs:
            *inner, last = words[run["first_word"] - 1 : run["last_word"]]
            assert (
                run["text"]
                == "".join(word["form"] + " " * word["space_after"] for word in inner)
                + last["form"]
            )
            assert run["score"] > 0 and run["chosen"] is not None
        chosen = [run for run in runs if run["chosen"]]
        assert all(
            earlier["last_word"] < later["first_word"]
            for earlier, later in pairwise(chosen)
        )
        assert sum(run["score"] for run in chosen) >= best[-1] - 1e-9
    found = {
        (run["sentence_id"], run["type"], run["first_word"], run["last_word"])
        for run in rows
        if run["chosen"]
    }
    return {
        "mentions": f1(found, set(map(tuple, wanted))) if wanted else float(not found)
    }


def assert_words_cover_text(text: str, words: list[dict]) -> None:
    assert [word["token_num"] for word in words] == list(range(1, len(words) + 1))
    assert all(
        word["word"] == text[word["start_char"] : word["end_char"]] != ""
        for word in words
    )
    assert all(
        earlier["end_char"] <= later["start_char"] for earlier, later in pairwise(words)
    )
    assert "".join(word["word"] for word in words) == "".join(
        char for char in text if not brute_force.is_space(char)
    )


def word_boundary_scores(rows: list[dict], data_dir: str) -> dict[str, float]:
    texts, wanted = {}, set()
    for passage_id, sentences in group_rows(
        treebank(data_dir, "test"), "passage_id", "sentence_id"
    ).items():
        words = [word for sentence in sentences for word in sentence["words"]]
        pieces = [word["form"] + " " * word["space_after"] for word in words]
        texts[str(passage_id)], starts = "".join(pieces), accumulate(
            map(len, pieces), initial=0
        )
        wanted |= {
            (str(passage_id), at, at + len(word["form"]))
            for at, word in zip(starts, words, strict=False)
        }
    by_rule = {
        (passage, *token[1:])
        for passage, text in texts.items()
        for token in brute_force.tokens(text)
    }
    found = {
        (row["identifier"], row["start_char"], row["end_char"])
        for row in rows
        if row["source"] == "treebank"
    }

    posts, titles = load_post_languages(data_dir), []
    n_texts = Counter(identifier for identifier, _ in posts)
    post_words = group_rows(
        [row for row in rows if row["source"] == "posts"], "identifier", "token_num"
    )
    for identifier, text in (post for post in posts if n_texts[post[0]] == 1):
        assert_words_cover_text(text, post_words[identifier])
        titles += [
            word["word"]
            for word in post_words[identifier]
            if text.startswith("Dr. ", word["start_char"])
        ]
    return {
        "words": f1(found, wanted),
        "words by rule": f1(by_rule, wanted),
        "missed by rule": mean(word in found for word in wanted - by_rule),
        "titles in posts": mean(title == "Dr." for title in titles),
    }


def language_scores(rows: list[dict], data_dir: str) -> dict[str, float]:
    """How often each language is detected in the posts with five words of its lexicon alone, and none of another's."""
    listed = defaultdict(set)
    right = defaultdict(list)
    for entry in pq.read_table(
        f"{data_dir}/lexicon.parquet", columns=["form", "lang"]
    ).to_pylist():
        listed[entry["form"]].add(entry["lang"])
    detected = {row["text_sha256"]: row["lang"] for row in rows}
    assert all(detected[row["text_sha256"]] == row["lang"] for row in rows)
    letters = {
        char
        for row in treebank(data_dir, "train")
        for word in row["words"]
        for char in word["form"].lower()
    }
    for _, text in load_post_languages(data_dir):
        lang = detected.get(hashlib.sha256(text.encode()).hexdigest(), "und")
        assert lang == "und" or any(
            char.isalpha() and char in letters for char in text.lower()
        )
        forms = {token.word.lower() for token in brute_force.tokens(text)}
        votes = [min(listed[form]) for form in forms if len(listed[form]) == 1]
        if len(votes) >= 5 and len(set(votes)) == 1:
            right[votes[0]].append(lang == votes[0])
    return {lang: mean(outcomes) for lang, outcomes in right.items()}


def word_vector_scores(rows: list[dict], data_dir: str) -> dict[str, float]:
    """For frequent words of one open class: how often the nearest is of that class, and how often it is predicted."""
    posts = load_post_languages(data_dir)
    counts = Counter()
    for (_, text), lang in posts.items():
        counts.update((lang, token.word.lower()) for token in brute_force.tokens(text))
    assert sorted(counts.items()) == sorted(
        ((row["lang"], row["form"]), row["n_words"]) for row in rows
    )
    assert np.isfinite([row["vector"] for row in rows]).all()

    tags = defaultdict(set)
    folds = defaultdict(set)
    probes = defaultdict(list)
    scores = {}
    for sentence in treebank(data_dir, "train") + treebank(data_dir, "test"):
        for word in sentence["words"]:
            tags[sentence["lang"], word["form"].lower()].add(word["upos"])
            folds[sentence["lang"], word["form"].lower()].add(sentence["fold"])
    for row in rows:
        key = row["lang"], row["form"]
        if row["n_words"] >= 20 and tags[key] in (
            {"NOUN"},
            {"PROPN"},
            {"VERB"},
            {"ADJ"},
        ):
            probes[row["lang"]].append(
                row | {"upos": min(tags[key]), "is_unseen": "train" not in folds[key]}
            )
    for lang, words in (
        (lang, words) for lang, words in probes.items() if len(words) >= 100
    ):
        vectors = np.array([word["vector"] for word in words])
        nearest = (vectors @ vectors.T - 3 * np.eye(len(words))).argmax(axis=1)
        scores[f"{lang} neighbours"] = mean(
            word["upos"] == words[at]["upos"] for word, at in zip(words, nearest)
        )
        if unseen := [
            word["predicted_upos"] == word["upos"]
            for word in words
            if word["is_unseen"]
        ]:
            scores[f"{lang} unseen"] = mean(unseen)
    return scores
