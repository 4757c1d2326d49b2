"""Plain Python reference implementations for results that cannot be expressed in SQL."""

import gzip
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def words(text: str | bytes | None) -> list[str]:
    text = text.decode("latin-1") if isinstance(text, bytes) else text
    return re.findall("[a-zA-Z']+", text or "")


def word_counts(data_dir: str) -> Counter:
    return Counter(
        word for row in table(data_dir, "text_lines") for word in words(row["line"])
    )


def word_counts_by(data_dir: str, key_func) -> dict[object, Counter]:
    """Return word counts grouped by ``key_func(row)``, omitting groups with no words."""
    counts = defaultdict(Counter)
    for row in table(data_dir, "text_lines"):
        counts[key_func(row)].update(words(row["line"]))
    return {key: group_counts for key, group_counts in counts.items() if group_counts}


def upload_content(upload: dict) -> tuple[str, bytes | None]:
    """Return an upload's status and content. The content is None if the upload is skipped."""
    name = upload["file_path"].split("/")[-1]
    content = upload["raw_bytes"]
    if content is None:
        return "deleted", None
    if name.startswith(("_", ".")):
        return "hidden", None
    if not content:
        return "empty", b""
    try:
        content = gzip.decompress(content) if name.endswith(".gz") else content
        content.decode()
    except UnicodeDecodeError:
        return "bad_utf8", content
    except (OSError, EOFError, zlib.error):
        return "damaged", None
    return "ok", content


def split_lines(content: bytes | None) -> list[bytes]:
    return (content or b"").removeprefix(b"\xef\xbb\xbf").splitlines()


def upload_word_counts(data_dir: str) -> Counter:
    uploads = table(data_dir, "text_files")
    return Counter(
        word for upload in uploads for word in words(upload_content(upload)[1])
    )


def components(nodes, edges) -> list[set]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    result, unvisited = [], set(nodes)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        unvisited -= component
        result.append(component)
    return result


def pagerank(
    n_nodes: int, edges: list[tuple[int, int]], damping: float = 0.85
) -> np.ndarray:
    """Compute PageRank by power iteration. ``edges`` lists each edge once per unit of weight."""
    sources, targets = np.array(edges, int).reshape(-1, 2).T
    out_degrees = np.bincount(sources, minlength=n_nodes)
    scores = np.full(n_nodes, 1 / n_nodes)
    for _ in range(200):
        contribs = damping * np.bincount(
            targets, scores[sources] / out_degrees[sources], n_nodes
        )
        scores = contribs + (1 - contribs.sum()) / n_nodes
    return scores


def text_vectors(data_dir: str, min_doc_freq: int = 5) -> dict[int, dict[str, float]]:
    """Return the L2-normalized TF-IDF vector of each text, omitting zero vectors."""
    term_freqs = word_counts_by(data_dir, lambda row: row["text_id"])
    doc_freqs = Counter(word for counts in term_freqs.values() for word in counts)
    idf = {
        w: math.log(len(term_freqs) / n)
        for w, n in doc_freqs.items()
        if min_doc_freq <= n < len(term_freqs)
    }
    vectors = {}
    for text_id, counts in term_freqs.items():
        if weights := {
            word: n * idf[word] for word, n in counts.items() if word in idf
        }:
            norm = math.hypot(*weights.values())
            vectors[text_id] = {word: weight / norm for word, weight in weights.items()}
    return vectors


def distances_to_means(vectors: dict, assignments: dict) -> dict[int, dict[int, float]]:
    """Return the squared distance from each unit vector to each cluster centroid."""
    sizes = Counter(assignments.values())
    centroids = defaultdict(Counter)
    for text_id, cluster in assignments.items():
        centroids[cluster].update(
            {word: x / sizes[cluster] for word, x in vectors[text_id].items()}
        )
    sq_norms = {
        cluster: math.hypot(*centroid.values()) ** 2
        for cluster, centroid in centroids.items()
    }
    return {
        text_id: {
            cluster: 1
            + sq_norms[cluster]
            - 2 * sum(x * centroid[word] for word, x in vector.items())
            for cluster, centroid in centroids.items()
        }
        for text_id, vector in vectors.items()
    }
