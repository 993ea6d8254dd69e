"""Links between overlapping boxes inside one grid cell, as a spanning forest.

Boxes are swept by their left edge; each box is compared only with boxes
still open at that x, and merged into their component with a union-find.
The output is one (id, root) row per box in a local component of two or more,
root being the component's smallest id, so a cell with many mutually
overlapping boxes yields a star, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def local_forest(pdf: pd.DataFrame) -> pd.DataFrame:
    ids = pdf["id"].to_numpy(object)
    x0 = pdf["min_lon"].to_numpy(float)
    y0 = pdf["min_lat"].to_numpy(float)
    x1 = pdf["max_lon"].to_numpy(float)
    y1 = pdf["max_lat"].to_numpy(float)
    n = len(ids)
    parent = list(range(n))

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    order = np.argsort(x0, kind="stable")
    open_boxes: list[int] = []
    for i in order:
        open_boxes = [j for j in open_boxes if x1[j] >= x0[i]]
        for j in open_boxes:
            if y0[i] <= y1[j] and y0[j] <= y1[i]:
                ri, rj = find(i), find(j)
                if ri != rj:
                    parent[ri] = rj
        open_boxes.append(i)
    roots = np.array([find(i) for i in range(n)])
    out = pd.DataFrame({"id": ids, "r": roots})
    sizes = out.groupby("r")["id"].transform("size")
    out = out[sizes > 1]
    out["root"] = out.groupby("r")["id"].transform("min")
    out["layer"] = pdf["layer"].iloc[0] if n else None
    return out[["layer", "id", "root"]]
