"""Batch many small records into a few Spark rows to reduce shuffle overhead.

Each Spark row costs tens of bytes and about a microsecond, far more than a four-byte hash. A packet
is a single row holding all records from one sender to one receiver, with a binary column per field.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

from loadstone.llm.arrays import to_binary_array, concat_bytes, run_starts


class PacketType:
    """A packet format, defined by the NumPy dtype of each record field."""

    def __init__(self, **fields: DTypeLike) -> None:
        self.fields = {name: np.dtype(dtype) for name, dtype in fields.items()}

    def send(
        self, sender: int, receivers: np.ndarray, **records: np.ndarray
    ) -> pa.Table:
        """Serialize records into one row per distinct receiver."""
        order = np.argsort(receivers, kind="stable")
        receivers = receivers[order].astype(np.int32)
        starts = run_starts(receivers)
        offsets = np.append(starts, len(order))
        payload = {
            name: to_binary_array(
                records[name][order].astype(dtype.base, copy=False), offsets
            )
            for name, dtype in self.fields.items()
        }
        senders = np.full(len(starts), sender, np.int32)
        return pa.table({"sender": senders, "receiver": receivers[starts], **payload})

    def receive(self, packets: pa.Table) -> dict[str, np.ndarray]:
        """Deserialize packets of this type into per-field arrays, plus each record's ``sender``."""
        records = {
            name: concat_bytes(packets[name]).view(dtype.base).reshape(-1, *dtype.shape)
            for name, dtype in self.fields.items()
        }
        name, dtype = next(iter(self.fields.items()))
        record_counts = (
            pc.binary_length(packets[name]).fill_null(0).to_numpy() // dtype.itemsize
        )
        return records | {
            "sender": np.repeat(packets["sender"].to_numpy(), record_counts)
        }


def packet_schema(*packet_types: PacketType) -> str:
    """Return the DDL schema for a table of these packet types. Field names must be unique."""
    fields = (
        f"{name} binary" for packet_type in packet_types for name in packet_type.fields
    )
    return ", ".join(["sender int", "receiver int", *fields])


def combine_packets(packets: Iterable[pa.Table]) -> pa.Table:
    """Concatenate packets of different types into one table."""
    return pa.concat_tables(packets, promote_options="default")
