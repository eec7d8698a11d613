"""Reference implementation of Levenshtein edit distance."""

from os.path import commonprefix


def edit_distance(source: str, target: str) -> int:
    prefix_length = len(commonprefix([source, target]))
    source = source[prefix_length:]
    target = target[prefix_length:]
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]
