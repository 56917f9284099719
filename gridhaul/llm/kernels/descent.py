"""Smooth convex minimisation with lower bounds, in few evaluations since each is a Spark job."""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

MAX_STEPS, MEMORY, MAX_SHRINKS = 200, 30, 12
# Stop when the predicted improvement from a full step is below this fraction of the loss.
TOLERANCE = 1e-5
# Fraction of the largest gradient magnitude added to the Hessian diagonal, which is nearly zero on
# separable data. This keeps steps short far from the minimum without slowing convergence near it.
DAMPING = 0.1


class LossEvaluation(NamedTuple):
    """A loss, its gradient and the diagonal of its Hessian."""

    loss: float
    slope: np.ndarray
    curvature: np.ndarray


def minimise(
    evaluate: Callable[[np.ndarray], LossEvaluation], floor: np.ndarray
) -> np.ndarray:
    """Run projected L-BFGS from zero. Each step skips coordinates whose lower bound is active."""
    params = np.zeros(len(floor))
    history = deque(maxlen=MEMORY)
    current = evaluate(params)
    for _ in range(MAX_STEPS):
        step = _newton_step(
            current, history, is_free=(params > floor) | (current.slope < 0)
        )
        if -current.slope @ step < TOLERANCE * max(current.loss, 1):
            break
        for backtracks in range(MAX_SHRINKS):
            delta = np.maximum(params + step / 4**backtracks, floor) - params
            if (candidate := evaluate(params + delta)).loss < current.loss:
                break
        else:
            break
        history.append((delta, candidate.slope - current.slope))
        params, current = params + delta, candidate
    return params


def _newton_step(
    current: LossEvaluation, history: Sequence[tuple], is_free: np.ndarray
) -> np.ndarray:
    """Run the two-loop recursion on the free coordinates, initialised with the Hessian diagonal."""
    history = [(delta * is_free, grad_delta * is_free) for delta, grad_delta in history]
    history = [
        (delta, grad_delta) for delta, grad_delta in history if delta @ grad_delta > 0
    ]
    step, alphas = -current.slope * is_free, []
    diagonal = current.curvature + DAMPING * np.abs(step).max()
    for delta, grad_delta in reversed(history):
        alphas.append(delta @ step / (delta @ grad_delta))
        step = step - alphas[-1] * grad_delta
    step = step / diagonal
    for delta, grad_delta in history[-1:]:
        step *= delta @ grad_delta / (grad_delta @ (grad_delta / diagonal))
    for (delta, grad_delta), alpha in zip(history, reversed(alphas), strict=True):
        step = step + (alpha - grad_delta @ step / (delta @ grad_delta)) * delta
    return step
