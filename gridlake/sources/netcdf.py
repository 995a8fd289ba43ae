"""Read gridded variables from classic NetCDF files that are stored as rows of a table.

A file's header tells where each variable lies.  It is read first, and gives a plan: the
byte ranges of every declared variable.  Spark cuts these ranges out of the files and deals
them out, so that the numbers of a large file are decoded by many tasks.
"""

from __future__ import annotations

import datetime as dt
import re
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

#: Number types by their code in the file; all are big-endian.
TYPES = {1: ">i1", 2: "S1", 3: ">i2", 4: ">i4", 5: ">f4", 6: ">f8"}
AXES = ("time", "latitude", "longitude")
#: Bytes of a file that are searched for its header first; only longer headers need the whole file.
HEADER_BYTES = 65_536
#: Bytes of numbers that are cut out of a file together, about.
RANGE_BYTES = 1_000_000
#: Numbers that are decoded at once, as their coordinates and times take far more memory than they do.
NUMBERS_AT_ONCE = 50_000
SECONDS = {"day": 86_400, "hour": 3600, "minute": 60, "second": 1}
SINCE = re.compile(
    r"\s*(day|hour|minute|second)s? +since +(\d{1,4})-(\d\d?)-(\d\d?)(?:[T ]+(\d\d?)(?::(\d\d?))?(?::(\d\d?))?)?", re.I
)
TOO_LONG = "header longer than read"

RANGE = "struct<first: bigint, at: int, bytes: int>"
VARIABLE = (
    f"struct<name: string, unit: string, description: string, found: boolean, dtype: string, order: array<int>, "
    f"scale: double, shift: double, marks: array<double>, ranges: array<{RANGE}>>"
)
AXIS = f"struct<dtype: string, ranges: array<{RANGE}>>"
PLAN = f"struct<problem: string, units: string, axes: array<{AXIS}>, variables: array<{VARIABLE}>>"
FACT = "src_file string, time timestamp_ntz, latitude double, longitude double, var_name string, value double"


class Unreadable(ValueError):
    """Why a file gives no rows."""


@dataclass
class Variable:
    """A variable as the header describes it."""

    dims: list[int]
    attributes: dict[str, object]
    dtype: str
    begin: int
    shape: list[int] = field(default_factory=list)
    step: int = 0  # bytes from one record to the next; 0 if it has no records

    def size(self) -> int:
        return int(np.prod(self.shape, dtype="i8")) * np.dtype(self.dtype).itemsize

    def end(self) -> int:
        if not self.step:
            return self.begin + self.size()
        records = self.shape[0]
        return self.begin + (records - 1) * self.step + self.size() // records if records else 0


class Header:
    """The dimensions and variables of a classic NetCDF file."""

    def __init__(self, data: bytes, length: int):
        self.data, self.at = data, 4
        if data[:3] != b"CDF" or data[3:4] not in (b"\x01", b"\x02"):
            raise Unreadable("not a classic NetCDF file")
        self.offset = ">i" if data[3] == 1 else ">q"
        records = self.number(">I")
        self.dims = [(self.name(), self.number()) for _ in self.items(10)]
        self.attributes = self.read_attributes()
        self.variables: dict[str, Variable] = {}
        for _ in self.items(11):
            name = self.name()
            dims = [self.number() for _ in range(self.number())]
            attributes, dtype, _ = self.read_attributes(), TYPES.get(self.number()), self.number(">I")
            if dtype is None or any(not 0 <= d < len(self.dims) for d in dims):
                raise Unreadable("damaged header")
            self.variables[name] = Variable(dims, attributes, dtype, self.number(self.offset))
        self.lay_out(records, length)
        if any(v.begin < 0 or v.end() > length for v in self.variables.values()):
            raise Unreadable("cut off")

    def number(self, kind: str = ">i") -> int:
        (found,) = struct.unpack_from(kind, self.data, self.at)
        self.at += struct.calcsize(kind)
        return found

    def take(self, size: int) -> bytes:
        """Some bytes and what fills them up to a multiple of four."""
        start, self.at = self.at, self.at + size + -size % 4
        if size < 0 or self.at > len(self.data):
            raise struct.error("header ends early")
        return self.data[start : start + size]

    def name(self) -> str:
        return self.take(self.number()).decode("utf-8", "replace")

    def items(self, kind: int) -> range:
        """The entries of a list, whose kind is 0 if there are none."""
        found, n = self.number(), self.number()
        if found != kind and (found or n):
            raise Unreadable("damaged header")
        return range(n)

    def read_attributes(self) -> dict[str, object]:
        found = {}
        for _ in self.items(12):
            name, dtype, n = self.name(), TYPES.get(self.number()), self.number()
            if dtype is None:
                raise Unreadable("damaged header")
            data = self.take(n * np.dtype(dtype).itemsize)
            text = dtype == "S1"
            found[name] = data.decode("utf-8", "replace").rstrip("\0") if text else np.frombuffer(data, dtype).tolist()
        return found

    def lay_out(self, records: int, length: int) -> None:
        """Shapes of all variables, and where their records lie."""
        by_record = [v for v in self.variables.values() if v.dims and self.dims[v.dims[0]][1] == 0]
        for v in self.variables.values():
            v.shape = [self.dims[d][1] for d in v.dims]
        sizes = []
        for v in by_record:
            v.shape[0] = 1
            sizes.append(v.size())
        step = sum(s + -s % 4 for s in sizes) if len(sizes) > 1 else sum(sizes)
        if records == 2**32 - 1 and by_record:  # written as a stream, so the length tells
            records = (length - min(v.begin for v in by_record)) // max(step, 1)
        for v in by_record:
            v.shape[0], v.step = records, step


def ranges(v: Variable) -> list[dict[str, int]]:
    """Byte ranges of a variable: its first number's place in the whole, start and length."""
    item = np.dtype(v.dtype).itemsize
    stretches = [(0, v.begin, v.size())]
    if v.step:
        each = v.size() // max(1, v.shape[0])
        stretches = [(i * each // item, v.begin + i * v.step, each) for i in range(v.shape[0])]
    most = RANGE_BYTES // item * item
    return [
        {"first": first + part // item, "at": at + part, "bytes": min(most, size - part)}
        for first, at, size in stretches
        for part in range(0, size, most)
    ]


def start_and_unit(units: str) -> tuple[int, int]:
    """The start that time is counted from and its unit, in microseconds."""
    if not (told := SINCE.match(units)):
        raise Unreadable("time without readable units")
    try:
        start = dt.datetime(*(int(x or 0) for x in told.groups()[1:]))
    except ValueError:
        raise Unreadable("time without readable units") from None
    return (start - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1), SECONDS[told[1].lower()] * 1_000_000


def plan_variable(entry: dict, v: Variable | None, axes: list[Variable]) -> dict:
    """How to read a declared variable; ``found`` tells if the file has it on its grid."""
    dims = [a.dims[0] for a in axes]
    plan = {key: entry[key] for key in ("name", "unit", "description")}
    if v is None or v.dtype == "S1" or sorted(v.dims) != sorted(dims):
        return plan | {"found": False}
    numbers = {k: x for k, x in v.attributes.items() if isinstance(x, list) and x}
    return plan | {
        "found": True,
        "dtype": v.dtype,
        "order": [v.dims.index(d) for d in dims],
        "scale": float(numbers.get("scale_factor", [1])[0]),
        "shift": float(numbers.get("add_offset", [0])[0]),
        "marks": [float(x) for name in ("_FillValue", "missing_value") for x in numbers.get(name, [])],
        "ranges": ranges(v),
    }


def plan_file(data: bytes | None, length: int | None, declared: list[dict] | None) -> dict:
    """Where a file has its axes and declared variables, or what is wrong with it."""
    if data is None:
        return {"problem": "without content"}
    try:
        header = Header(data, length)
        axes = [header.variables.get(a) for a in AXES]
        if any(a is None or len(a.dims) != 1 or a.dtype == "S1" for a in axes):
            raise Unreadable("without a time, latitude or longitude axis")
        units = str(axes[0].attributes.get("units", ""))
        start_and_unit(units)
    except Unreadable as e:
        return {"problem": str(e)}
    except (struct.error, OverflowError):
        return {"problem": TOO_LONG if len(data) < length else "cut off in its header"}
    first = {d["name"]: d for d in reversed(declared or []) if d and d["name"]}
    return {
        "units": units,
        "axes": [{"dtype": a.dtype, "ranges": ranges(a)} for a in axes],
        "variables": [plan_variable(d, header.variables.get(name), axes) for name, d in first.items()],
    }


def planned(files: DataFrame) -> DataFrame:
    """``files`` (path, content, declared) with the plan of each file in ``plan``."""
    kind = DataType.fromDDL(PLAN)
    arrow_kind = to_arrow_type(kind)

    @F.arrow_udf(kind)
    def plans(data: pa.Array, length: pa.Array, declared: pa.Array) -> pa.Array:
        rows = zip(data, length, declared)
        return pa.array([plan_file(d.as_py(), n.as_py(), v.as_py()) for d, n, v in rows], arrow_kind)

    length = F.octet_length("content")
    known = files.withColumn("plan", plans(F.substring("content", 1, HEADER_BYTES), length, "declared"))
    long = F.col("plan.problem").eqNullSafe(TOO_LONG)
    whole = plans(F.when(long, F.col("content")), length, "declared")
    return known.withColumn("plan", F.when(long, whole).otherwise(F.col("plan")))


def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges to the values that they hold, without missing ones."""
    for batch in batches:
        for row in range(batch.num_rows):
            r = batch.slice(row, 1).to_pylist()[0]
            axes = [np.frombuffer(b"".join(a["data"]), a["dtype"]).astype("f8") for a in r["axes"]]
            shape = [0] * 3
            for axis, dim in zip(axes, r["order"]):
                shape[dim] = len(axis)
            # a mark may be noted with more digits than the numbers have
            marks = np.array([*r["marks"], *(np.array(r["marks"], "f8").astype("f4") if r["dtype"] == ">f4" else [])])
            start, unit = start_and_unit(r["units"])
            numbers = np.frombuffer(r["data"], r["dtype"])
            for part in range(0, len(numbers), NUMBERS_AT_ONCE):
                stored = numbers[part : part + NUMBERS_AT_ONCE]
                places = np.unravel_index(r["first"] + part + np.arange(len(stored)), shape)
                time, latitude, longitude = (a[places[dim]] for a, dim in zip(axes, r["order"]))
                values = stored.astype("f8") * r["scale"] + r["shift"]
                kept = ~(np.isnan(values) | np.isin(stored.astype("f8"), marks) | np.isnan(time))
                at = pa.array((start + np.round(time[kept] * unit)).astype("i8"), pa.timestamp("us"))
                n = int(kept.sum())
                columns = [pa.repeat(r["path"], n), at, pa.array(latitude[kept]), pa.array(longitude[kept])]
                columns += [pa.repeat(r["name"], n), pa.array(values[kept])]
                yield pa.RecordBatch.from_arrays(
                    columns, ["src_file", "time", "latitude", "longitude", "var_name", "value"]
                )


def declared_values(files: DataFrame) -> DataFrame:
    """All values of the variables that the files are declared to hold.

    Columns: src_file, time, latitude, longitude, var_name, value.  Missing values are
    left out, and so are files that can't be read.
    """

    def cut(span):
        return F.substring("content", span["at"] + 1, span["bytes"])

    def axis(a):
        return F.named_struct(F.lit("dtype"), a["dtype"], F.lit("data"), F.transform(a["ranges"], cut))

    # files with a problem have no variables; a filter on it would have Spark plan every file twice
    by_variable = planned(files).select(
        "path", "content", "plan.units", F.transform("plan.axes", axis).alias("axes"), F.explode("plan.variables").alias("v")
    )
    by_range = by_variable.where("v.found").select("*", F.explode("v.ranges").alias("range"))
    cut_out = by_range.select(
        "path", "units", "axes", "v.name", "v.dtype", "v.order", "v.scale", "v.shift", "v.marks",
        "range.first", cut(F.col("range")).alias("data"),
    )
    return cut_out.repartition("path", "name", "first").mapInArrow(decode, FACT)


def write_classic(
    dims: dict[str, int], attributes: dict[str, str], variables: dict[str, tuple[list[str], dict, np.ndarray]]
) -> bytes:
    """A classic NetCDF file (64-bit offsets) with variables of (dimensions, attributes, numbers).

    An attribute is text or an array of numbers.
    """
    codes = {dtype: code for code, dtype in TYPES.items()}

    def padded(data: bytes) -> bytes:
        return data + bytes(-len(data) % 4)

    def name(text: str) -> bytes:
        return struct.pack(">i", len(text.encode())) + padded(text.encode())

    def listed(kind: int, entries: list[bytes]) -> bytes:
        return struct.pack(">ii", kind if entries else 0, len(entries)) + b"".join(entries)

    def noted(found: dict) -> bytes:
        entries = []
        for key, value in found.items():
            code, n, data = (2, len(value.encode()), value.encode()) if isinstance(value, str) else (
                codes[value.dtype.newbyteorder(">").str], len(value), value.astype(value.dtype.newbyteorder(">")).tobytes()
            )
            entries.append(name(key) + struct.pack(">ii", code, n) + padded(data))
        return listed(12, entries)

    numbers = [padded(x.astype(x.dtype.newbyteorder(">")).tobytes()) for _, _, x in variables.values()]
    head = b"CDF\x02" + struct.pack(">i", 0) + listed(10, [name(d) + struct.pack(">i", n) for d, n in dims.items()])
    head += noted(attributes)
    entries = [
        name(key) + struct.pack(f">i{len(on)}i", len(on), *(list(dims).index(d) for d in on)) + noted(notes)
        + struct.pack(">ii", codes[x.dtype.newbyteorder(">").str], len(data))
        for (key, (on, notes, x)), data in zip(variables.items(), numbers)
    ]
    begins = np.cumsum([len(head) + 8 + sum(len(e) + 8 for e in entries), *map(len, numbers)])
    return head + listed(11, [e + struct.pack(">q", b) for e, b in zip(entries, begins)]) + b"".join(numbers)
