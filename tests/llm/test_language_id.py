"""The byte network against a plain one that reads one position at a time."""

import numpy as np

from chainlake.llm import language_id
from chainlake.llm.language_id import IN_LETTERS, UNITS, WINDOW


def _states(raw, p, side):
    h, out = np.zeros(UNITS), []
    for b in raw:
        gates = 0.5 + 0.5 * np.tanh(p[f"gates_{side}"][b] + h @ p[f"inner_gates_{side}"])
        new = np.tanh(p[f"new_{side}"][b] + gates[UNITS:] * (h @ p[f"inner_new_{side}"]))
        h = gates[:UNITS] * h + (1 - gates[:UNITS]) * new
        out.append(h)
    return out


def _loss(byte, target, p):
    """Mean negative log probability of the right language over all bytes in letters."""
    logs = []
    for raw, label in zip(byte, target):
        for b, x, y in zip(raw, _states(raw, p, "a"), _states(raw[::-1], p, "b")[::-1]):
            if IN_LETTERS[b]:
                out = x @ p["out_a"] + y @ p["out_b"] + p["bias"]
                logs.append(np.log(np.exp(out).sum()) - out[label])
    return np.mean(logs)


def _sample():
    # Made-up words of two "languages" with the same letters in another order.
    texts = ["tarona melika, 12 sotari! " * 9, "anorat akilem; 7 iratos? " * 9, "é 日本 tarona " * 5]
    byte, owner = language_id.windows(texts)
    return texts, byte, [("x", "y", "x")[i] for i in owner]


def test_texts_are_read_as_byte_by_byte():
    texts, byte, languages = _sample()
    model = language_id.fit(byte, languages)
    names, scores = language_id.read([*texts, None, "", "12 -- 7", "№ 5"], model)
    assert names == ["x", "y", "x", *["und"] * 4] and not scores[3:].any()
    for text, name, score in zip(texts, names, scores):
        raw, p, probs = text.encode(), model["weights"], []
        for i in range(0, len(raw), WINDOW):
            part = raw[i : i + WINDOW].ljust(WINDOW, b"\0")
            for b, x, y in zip(part, _states(part, p, "a"), _states(part[::-1], p, "b")[::-1]):
                if IN_LETTERS[b]:
                    out = np.exp(x @ p["out_a"] + y @ p["out_b"] + p["bias"])
                    probs.append(out[model["names"].index(name)] / out.sum())
        assert abs(np.mean(probs) - score) < 1e-4


def test_training_follows_the_slope_of_the_loss(monkeypatch):
    _, byte, languages = _sample()
    target = [("x", "y").index(x) for x in languages]
    monkeypatch.setattr(language_id, "STEPS", 0)
    p = language_id.fit(byte, languages)["weights"]
    part, kept = byte.T.astype(np.intp), ([], [])
    d, ahead, _ = language_id._positions(part, p, kept)
    d[np.tile(target, WINDOW), np.arange(d.shape[1])] -= 1
    d *= IN_LETTERS[part].ravel() / IN_LETTERS[part].sum()
    grads = language_id._back(part, p, "a", kept[0], (p["out_a"] @ d).T.reshape(ahead.shape))
    wide = {k: v.astype(np.float64) for k, v in p.items()}
    for name, at in (("gates_a", (97, 3)), ("gates_a", (97, UNITS + 3)), ("new_a", (111, 5)), ("inner_gates_a", (2, 7)), ("inner_new_a", (4, 1))):
        up, down = ({**wide, name: wide[name].copy()} for _ in range(2))
        up[name][at] += 1e-4
        down[name][at] -= 1e-4
        assert abs((_loss(byte, target, up) - _loss(byte, target, down)) / 2e-4 - grads[name][at]) < 1e-5
