"""Brute-force reference implementations of the operators, in plain Python and written for clarity rather than speed."""

import hashlib
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, zip_longest


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def bare_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def runs(words, n):
    """Return all word n-grams. A non-empty list with fewer than ``n`` words gives a single shorter n-gram."""
    return (
        [tuple(words[i : i + n]) for i in range(max(len(words) - n, 0) + 1)]
        if words
        else []
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def groups(n_nodes, edges):
    """Return each node's connected component as a set of nodes."""
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def near_duplicates(docs):
    shingle_sets = [set(runs(spaced_words(lower(doc["text"])), 5)) for doc in docs]

    def is_similar(i, j):
        n_shared = len(shingle_sets[i] & shingle_sets[j])
        return n_shared and 100 * n_shared >= 75 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - n_shared
        )

    components = groups(
        len(docs),
        (pair for pair in combinations(range(len(docs)), 2) if is_similar(*pair)),
    )
    for doc, shingles, component in zip(docs, shingle_sets, components):
        min_id = min(
            (docs[i]["doc_id"] for i in component if docs[i]["doc_id"] is not None),
            default=None,
        )
        doc_id = doc["doc_id"]
        yield dict(
            doc_id=doc_id,
            n_shingles=len(shingles),
            component_id=min_id,
            kept=doc_id == min_id,
        )


def _span_summary(doc, spans, kinds):
    counts = {f"n_{kind}": sum(span[0] == kind for span in spans) for kind in kinds}
    return dict(
        doc_id=doc["doc_id"],
        **counts,
        base_sha256=sha256(",".join("%s:%d:%d" % span for span in spans)),
    )


def detect_pii(doc):
    def digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(float, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, doc["text"] or "")
        if is_valid(match[0])
    ]
    return _span_summary(doc, spans, rules)


def detect_credentials(doc):
    rules = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, doc["text"] or "")
        if len(match[group]) >= min_length
    ]
    return _span_summary(doc, sorted(spans, key=lambda span: span[1]), rules)


def detect_licenses(doc):
    words = bare_words(doc["text"])
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    starts = range(len(words))
    matches = {
        i: label
        for i in starts
        for label, phrase in phrases.items()
        if words[i : i + len(phrase)] == phrase
    }
    return dict(
        doc_id=doc["doc_id"],
        n_words=len(words),
        n_base=len(matches),
        first_word=min(matches, default=None),
        last_word=max(matches, default=None),
        base_labels=",".join(sorted(set(matches.values()))),
    )


def detect_contamination(docs, items):
    item_ids_by_ngram = defaultdict(set)
    for item in items:
        for ngram in runs(bare_words(item["text"]), 13):
            item_ids_by_ngram[ngram].add(item["item_id"])
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    for doc in docs:
        words = bare_words(doc["text"])
        matched_positions = set()
        item_ids = set()
        for n in ngram_sizes:
            for i in range(len(words) - n + 1):
                if matched_ids := item_ids_by_ngram.get(tuple(words[i : i + n])):
                    matched_positions.update(range(i, i + n))
                    item_ids |= matched_ids - {None}
        yield dict(
            doc_id=doc["doc_id"],
            n_words=len(words),
            n_hit=len(matched_positions),
            n_items=len(item_ids),
            items_sha256=sha256(",".join(sorted(map(str, item_ids)))),
            contaminated=bool(matched_positions)
            and 20 * len(matched_positions) >= len(words),
        )


def match_url_rule(page, rules):
    after_scheme = (page["url"] or "").partition("://")[2]
    host = re.split("[/?#]", after_scheme)[0]
    path, host = re.split("[?#]", after_scheme[len(host) :])[0], lower(host)
    host_rules = [
        (domain, prefix)
        for _, domain, prefix in rules
        if f".{host}".endswith(f".{domain}")
    ]
    matching_rules = [
        domain + prefix for domain, prefix in host_rules if path.startswith(prefix)
    ]
    return dict(
        page_id=page["page_id"],
        host=host,
        path=path,
        rule=max(matching_rules, key=len, default=None),
    )


def quality_counts(doc):
    text = doc["text"] or ""
    words = spaced_words(text)
    lines = [line for line in text.split("\n") if spaced_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return dict(
        doc_id=doc["doc_id"],
        n_words=len(words),
        word_chars=sum(map(len, words)),
        n_symbols=sum(char in "#*$%&|<>" for char in text),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=len(repeated),
        base_failed=len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def mix_targets(docs):
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(spaced_words(doc["text"]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        rate = Fraction(sizes.total() - sum(targets.values()), sum(weights.values()))
        capped_sources = [
            source
            for source, weight in weights.items()
            if rate * weight > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(rate * weights.pop(source), 3 * sizes[source])
    for doc in docs:
        source, size = doc["source"], len(spaced_words(doc["text"]))
        yield dict(
            doc_id=doc["doc_id"],
            size=size,
            source_size=sizes[source],
            target=float(targets[source]),
        )


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def line_words(line):
    return bare_words(
        re.sub("(?=[\u3000-\U0010ffff])", " ", re.sub("[0-9]", "0", line.lower()))
    )


def deduplicated_lines(docs):
    """Remove near-duplicate lines by comparing all pairs of distinct lines on edit similarity alone."""
    texts = sorted(
        {(doc["doc_id"], doc["text"]) for doc in docs},
        key=lambda doc: (doc[0] is None, doc[0] or 0),
    )
    distinct = sorted(
        {
            " ".join(line_words(line))
            for _, text in texts
            for line in (text or "").split("\n")
        }
        - {""}
    )
    tokenised = [line.split(" ") for line in distinct]
    multisets = [
        {f"{word} {i}" for word, count in Counter(words).items() for i in range(count)}
        for words in tokenised
    ]

    def is_similar(i, j):
        left, right = tokenised[i], tokenised[j]
        max_length = max(len(left), len(right))
        max_edits = max_length // 5
        # Lower bound: each word missing from the other line costs one edit.
        if (
            abs(len(left) - len(right)) > max_edits
            or max_length - len(multisets[i] & multisets[j]) > max_edits
        ):
            return False
        n_mismatches = sum(
            left_word != right_word
            for left_word, right_word in zip_longest(left, right)
        )
        return n_mismatches <= max_edits or edit_distance(left, right) <= max_edits

    components = groups(
        len(distinct),
        (pair for pair in combinations(range(len(distinct)), 2) if is_similar(*pair)),
    )
    component_by_line = {
        line: min(component) for line, component in zip(distinct, components)
    }
    seen = set()
    for doc_id, text in texts:
        lines = [] if text is None else text.split("\n")
        deduped = []
        for line in lines:
            component = component_by_line.get(" ".join(line_words(line)))
            if component is None or component not in seen:
                deduped.append(line)
            seen.add(component)
        yield dict(
            doc_id=doc_id,
            n_lines=len(lines),
            n_removed=len(lines) - len(deduped),
            text=text and "\n".join(deduped),
        )
