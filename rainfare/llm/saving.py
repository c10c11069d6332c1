"""Save and load a small model's arrays as a single file, so later jobs can reuse the model without refitting."""

import io
from dataclasses import fields

import numpy as np

from rainfare.sources.storage import Location


def save_fields(model, file: Location) -> None:
    """Write a dataclass's fields as a NumPy archive. The file must not exist yet."""
    buffer = io.BytesIO()
    np.savez_compressed(
        buffer, **{field.name: getattr(model, field.name) for field in fields(model)}
    )
    file.create_bytes(buffer.getvalue())


def load_fields(file: Location) -> dict[str, np.ndarray | float]:
    with np.load(io.BytesIO(file.read_bytes())) as archive:
        return {
            name: array if array.ndim else array.item()
            for name, array in archive.items()
        }
