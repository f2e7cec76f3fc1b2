"""NumPy reference implementation of the LSTM network, evaluated one sample at a time."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from marketloom.operators.features import FEATURES


def tensors_by_fold(weights_table: pa.Table) -> dict[int, dict[str, np.ndarray]]:
    tensors = defaultdict(dict)
    for row in weights_table.to_pandas().itertuples():
        tensors[row.fold][row.tensor] = row.weights.astype(float).reshape(row.shape)
    return tensors


def reference_forward_pass(tensors: dict[str, np.ndarray], steps) -> float:
    def sigmoid(z):
        return np.exp(-np.logaddexp(0, -z))

    hidden = cell = np.zeros(len(tensors["lstm_recurrent"]))
    for step in steps:
        z = (
            step @ tensors["lstm_kernel"]
            + hidden @ tensors["lstm_recurrent"]
            + tensors["lstm_bias"]
        )
        input_gate, forget_gate, candidate, output_gate = z.reshape(4, -1)
        cell = sigmoid(forget_gate) * cell + sigmoid(input_gate) * np.tanh(candidate)
        hidden = sigmoid(output_gate) * np.tanh(cell)
    dense = np.maximum(hidden @ tensors["dense_kernel"] + tensors["dense_bias"], 0)
    return sigmoid(dense @ tensors["output_kernel"] + tensors["output_bias"]).item()


def iter_complete_sequences(
    indicators: pd.DataFrame, scalers: pd.DataFrame
) -> Iterator[tuple]:
    """Yield (ticker, last date, next date, time steps) for each window of 15 scaled rows with no nulls."""
    statistics = scalers.set_index("feature").loc[list(FEATURES)]
    for ticker, ticker_df in indicators.sort_values("date").groupby("ticker"):
        scaled = (
            (ticker_df[list(FEATURES)] - statistics["mean"]) / statistics["scale"]
        ).to_numpy(np.float32)
        dates = [*ticker_df.date, None]
        for stop in range(15, len(ticker_df) + 1):
            if not np.isnan(steps := scaled[stop - 15 : stop]).any():
                yield ticker, dates[stop - 1], dates[stop], steps
