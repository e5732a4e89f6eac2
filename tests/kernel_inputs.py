"""Builds Arrow batches of kernel inputs from plain item dictionaries."""

import pyarrow as pa

from tests.brute_force import wrap


def week_arrays(item):
    H, E, A, X = (item.get(n, {}) for n in ("holiday", "lift", "share", "percent"))
    hr, lr, pp = [], [], []
    for w in range(item["starts"][0], item["out_week"] + 1):
        c, p = wrap(w), wrap(w - 1)
        hp = H.get(p, 1.0)
        hr.append(H.get(c, 1.0) / (1.0 if hp == 0 else hp))
        lr.append(E.get(c, 1.0) / E.get(p, 1.0))
        pp.append((1.0 - X.get(c, 0.0) * 0.01) * A.get(c, 0.0) + (1.0 - A.get(c, 0.0)))
    return hr, lr, pp


def batch_of(items, ladders=None):
    cols = {k: [] for k in ("key", "md_count", "reg_price", "disc", "on_hand", "predicted_sale", "initial_pe",
                            "seasonality", "ptd_ratio", "sub", "sal_value", "clearance_flag_final", "starts",
                            "out_week", "depth_factors", "breakage", "is_basic", "hr", "lr", "pp", "cost")}
    for it in items:
        hr, lr, pp = week_arrays(it)
        cols["key"].append(it["key"])
        cols["md_count"].append(len(it["starts"]))
        for k in ("reg_price", "disc", "on_hand", "predicted_sale", "initial_pe", "seasonality", "ptd_ratio", "sub",
                  "sal_value", "cost"):
            cols[k].append(float(it[k]))
        cols["clearance_flag_final"].append(it["clearance"])
        cols["starts"].append(list(it["starts"]))
        cols["out_week"].append(it["out_week"])
        cols["depth_factors"].append(list(it.get("depth", [])))
        cols["breakage"].append([{"k": k, "v": v} for k, v in it.get("breakage", {}).items()])
        cols["is_basic"].append(it["season_cd"] in ("C", "T", "1", "6", "9"))
        cols["hr"].append(hr)
        cols["lr"].append(lr)
        cols["pp"].append(pp)
    types = {
        "key": pa.string(), "md_count": pa.int32(), "clearance_flag_final": pa.int32(), "out_week": pa.int32(),
        "starts": pa.list_(pa.int32()), "depth_factors": pa.list_(pa.float64()),
        "breakage": pa.list_(pa.struct([("k", pa.int32()), ("v", pa.float64())])), "is_basic": pa.bool_(),
        "hr": pa.list_(pa.float64()), "lr": pa.list_(pa.float64()), "pp": pa.list_(pa.float64()),
    }
    arrays = [pa.array(v, type=types.get(k, pa.float64())) for k, v in cols.items()]
    names = list(cols)
    if ladders is not None:
        arrays.append(pa.array(ladders, type=pa.list_(pa.int32())))
        names.append("ladder")
    return pa.RecordBatch.from_arrays(arrays, names=names)
