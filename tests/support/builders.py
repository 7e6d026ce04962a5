"""Builders for small test tables and files. All data is synthetic, and malformed entries are intentional."""

import struct
import zlib
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from pixelframe.kernels.backbones import LayerBackbone
from pixelframe.kernels.layers import Layer, init_random_network
from pixelframe.kernels.pixels import InputSpec
from pixelframe.sources.model_files import write_layers

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_TIME = pa.timestamp("us")
_FLOATS = pa.list_(pa.float32())
_IMAGE_COLUMNS = dict(
    origin=_TEXT, height=_INT, width=_INT, nchannels=_INT, mode=_INT, data=pa.binary()
)
COLUMNS = {
    "photos": dict(**_IMAGE_COLUMNS, modified_at=_TIME),
    "photo_arrivals": dict(
        arrival_id=_LONG,
        change_kind=_TEXT,
        event_time=_TIME,
        received_at=_TIME,
        image=pa.struct(_IMAGE_COLUMNS),
    ),
    "bucket_objects": dict(
        object_key=_TEXT, size_bytes=_LONG, last_modified=_TIME, content=pa.binary()
    ),
    "local_files": dict(file_path=_TEXT, modified_at=_TIME, content=pa.binary()),
    "stored_features": dict(origin=_TEXT, computed_at=_TIME, features=_FLOATS),
    "model_files": dict(file_name=_TEXT, content=pa.binary()),
    "digits": dict(
        digit_id=_LONG, split=_TEXT, pixels=pa.list_(pa.list_(pa.int16())), label=_INT
    ),
    "run_scores": dict(
        score_id=_LONG,
        run_id=_LONG,
        phase=_TEXT,
        epoch=_INT,
        label=_INT,
        prediction=_INT,
        probability=_FLOATS,
        scored_at=_TIME,
    ),
}

URI_LABELS = [
    "Apple%20Red",
    "apple",
    "Mix+1",
    "100%",
    "%-0",
    "P%C3%AAche",
    'a,"b" ',
    "\uff21",
    "\U0001f34e",
    "x\r\ny",
]
FOLDER_NAMES = [
    "Apple Red",
    " pad ",
    'a,"b"\\',
    "10%20+",
    "[x]{y}*?",
    "k=v",
    "c:d",
    "Pe\u0302che",
    "x\r\ny",
    "#z",
]


def day(number: float) -> datetime:
    return datetime(2025, 1, 1) + timedelta(days=number)


def random_image(
    seed: int, height: int = 6, width: int = 9, channels: int = 3
) -> np.ndarray:
    """Generate an image of random noise around a seed-dependent base colour."""
    rng = np.random.default_rng(seed)
    noise = rng.integers(0, 256, channels) + rng.integers(
        -90, 90, (height, width, channels)
    )
    return noise.clip(0, 255).astype(np.uint8)


def make_image_row(origin: str | None, pixels: np.ndarray) -> tuple:
    return (origin, *pixels.shape, 8 * (pixels.shape[2] - 1), pixels.tobytes())


def encode_png(pixels: np.ndarray) -> bytes:
    """Encode a grey, BGR or BGRA pixel array as a PNG."""
    _, width, channels = pixels.shape
    png_pixels = pixels[:, :, [2, 1, 0, 3][:channels]] if channels > 1 else pixels
    return encode_png_rows(
        [row.tobytes() for row in png_pixels], width, 8, {1: 0, 3: 2, 4: 6}[channels]
    )


def encode_png_rows(
    rows: list[bytes], width: int, bit_depth: int, colour_type: int
) -> bytes:
    header = struct.pack(">IIBBBBB", width, len(rows), bit_depth, colour_type, 0, 0, 0)
    chunks = [
        b"IHDR" + header,
        b"IDAT" + zlib.compress(b"".join(b"\0" + row for row in rows)),
        b"IEND",
    ]
    framed_chunks = (
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed_chunks)


def write_files(root: Path, files: dict[str, bytes | None]) -> str:
    """Write each entry to its relative path under ``root``. A value of None creates a folder."""
    for key, content in files.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        if content is None:
            (root / key).mkdir(exist_ok=True)
        else:
            (root / key).write_bytes(content)
    return str(root)


def read_files(root: Path) -> dict[str, bytes | None]:
    """Read a directory tree into the format used by :func:`write_files`, including an entry for every folder."""
    entries = {path.relative_to(root).as_posix(): path for path in root.rglob("*")}
    return dict(
        (f"{key}/", None) if path.is_dir() else (key, path.read_bytes())
        for key, path in entries.items()
    )


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_struct_array(pa.array(rows, pa.struct(COLUMNS[table]))), path
    )


def write_tables(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all tables, empty where no rows are given, and two networks with random weights."""
    for table in COLUMNS:
        write_rows(folder / f"{table}.parquet", table, rows_by_table.get(table, []))
    write_layers(
        make_conv_layers([(8, 3, 4), (4, 4, 8), (1, 8, 2048)], 12),
        f"file://{folder}/backbone_layers.parquet",
    )
    write_layers(
        init_random_network([784, 16, 16, 10], seed=5),
        f"file://{folder}/digit_model_layers.parquet",
    )
    return str(folder)


def make_conv_layers(shapes: list[tuple[int, int, int]], n_classes: int) -> list[Layer]:
    """Build random convolution layers with the given (kernel_size, n_in, n_out) shapes, plus a classification head."""
    rng, layers = np.random.default_rng(1), []
    for index, (kernel_size, n_in, n_out) in enumerate(
        [*shapes, (1, shapes[-1][2], n_classes)]
    ):
        weights = rng.normal(
            0,
            1.5 / kernel_size / n_in**0.5 / (1 if index else 64),
            (kernel_size * kernel_size * n_in, n_out),
        )
        name, activation = (
            ("head", "softmax")
            if index == len(shapes)
            else (f"conv{index + 1}", "relu")
        )
        layers.append(
            Layer(
                name, weights, rng.normal(0.1, 0.2, n_out), activation, kernel_size
            ).astype(np.float32)
        )
    return layers


def make_tiny_backbone(
    spec: InputSpec = InputSpec(height=8, width=12)
) -> LayerBackbone:
    """Build a backbone with a 2x3x16 feature map and five classes."""
    return LayerBackbone(make_conv_layers([(2, 3, 4), (2, 4, 5), (1, 5, 16)], 5), spec)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build a few rows per table, covering every kind of dirty data the jobs must handle."""
    photos = _make_photo_rows()
    return {
        "photos": photos,
        "photo_arrivals": _make_arrival_rows([row[0] for row in photos]),
        "bucket_objects": [
            (key, len(body or b"12"), day(n % 45), body)
            for n, (key, body) in enumerate(_make_bucket_rows())
        ],
        "local_files": [
            (path, day(1), content) for path, content in _make_local_file_rows()
        ],
        "stored_features": _make_feature_rows([row[0] for row in photos]),
        "digits": _make_digit_rows(),
        "run_scores": _make_score_rows(),
    }


def _make_origin(number: int) -> str:
    return f"s3a://b.example/{'Training' if number % 3 else 'Test'}/{URI_LABELS[number % len(URI_LABELS)]}/{number}.jpg"


def _make_photo_rows() -> list[tuple]:
    shapes = [
        (6, 9, 3),
        (7, 4, 1),
        (5, 8, 4),
        (1, 1, 3),
        (1, 20, 4),
        (30, 1, 1),
        (9, 6, 3),
    ]
    images = {
        _make_origin(n): random_image(n, *shapes[n % len(shapes)]) for n in range(22)
    }
    images |= {
        _make_origin(22): random_image(22, 224, 224),
        _make_origin(23): random_image(23, 500, 12),
        _make_origin(25): images[_make_origin(1)],
        "no-slash": random_image(30),
        "/Training//empty-label": np.zeros((3, 4, 3), np.uint8),
        "x/Training/apple/deeper/white.png": np.full((4, 3, 3), 255, np.uint8),
    }
    invalid_images = [
        (-1, -1, -1, -1, b""),
        (None, 2, 3, 16, b"123456"),
        (1, 2, 3, 16, None),
        (0, 2, 3, 16, b""),
        (-1, -2, 3, 16, b"123456"),
        (1, 3, 2, 8, b"123456"),
        (1, 3, 3, 16, b"123456"),
        (65536, 65536, 1, 0, b""),
        (2**31 - 1, 2**31 - 1, 4, 24, b"1234"),
    ]
    rows = [make_image_row(origin, pixels) for origin, pixels in images.items()]
    rows += [("x/Test/apple/no-mode", 1, 2, 3, None, b"\n\r\x00\x85\xff\x80")]
    rows += [
        (f"x/Training/{'apple' if n % 2 else 'Broken'}/{n}", *fields)
        for n, fields in enumerate(invalid_images)
    ]
    return [(*row, day(2 * n) if n % 7 else None) for n, row in enumerate(rows)]


def _make_arrival_rows(origins: list[str]) -> list[tuple]:
    rng, rows = np.random.default_rng(2), []
    for n in range(50):
        origin = [*origins[:5], *map(_make_origin, range(40, 47)), "bare", None][
            rng.integers(14)
        ]
        change_kind = ["put", "put", "put", "delete"][rng.integers(4)]
        event_time = day(60 + rng.integers(6) / 2)
        image = (
            make_image_row(origin, random_image(100 + n))
            if change_kind == "put"
            else (origin, *[None] * 5)
        )
        image = {
            3: (origin, -1, -1, -1, -1, b""),
            7: None,
            9: (origin, 1, 1, 1, 0, None),
        }.get(n % 13, image)
        delay = timedelta(hours=1, microseconds=int(rng.integers(-1, 2)))
        rows.append((n * 37 % 101, change_kind, event_time, event_time + delay, image))
    return rows + rows[:6] + [rows[1]] * 25


def _make_bucket_rows() -> list[tuple[str, bytes | None]]:
    valid_png = encode_png(random_image(1))
    objects = {
        f"dataset/{'Training' if n % 4 else 'Test'}/{FOLDER_NAMES[n % 10]}/{n}:a.png": encode_png(
            random_image(n, 4 + n % 5, 7, (3, 1, 4)[n % 3])
        )
        for n in range(21)
    }
    names = [
        "copy.txt",
        "copy.gz",
        "_hidden.png",
        ".hidden.png",
        "_k=v/a.png",
        "k=v/a.png",
        "deeper/a.png",
        "both/a",
    ]
    objects |= {
        f"dataset/Training/Apple Red/{name}": valid_png for name in [*names, "both"]
    }
    invalid_files = {
        "cut.png": valid_png[:60],
        "no-end.png": valid_png[:-12],
        "text.png": b"text",
        "empty.png": b"",
        "lost.png": None,
    }
    objects |= {
        f"dataset/Training/Apple Red/{name}": content
        for name, content in invalid_files.items()
    }
    objects |= {
        "dataset/Training/high.png": valid_png,
        "dataset/Test/bare/": b"",
        "datasets/Training/a/b.png": valid_png,
    }
    edge_case_keys = [
        "",
        "/",
        "/abs",
        "a//b",
        "a//",
        "../up",
        "m/./x",
        "m/../x",
        "m/\0",
        "é" * 128,
        "é" * 127 + "x",
        "m/marker/",
    ]
    edge_case_keys += [
        "m/f",
        "m/f/",
        "m/g",
        "m/g/../h",
        "m/n\n",
        "m/n/\n",
        "top",
        "d/" * 45 + "deep",
    ]
    objects |= {key: key.encode() for key in edge_case_keys}
    objects |= {
        f"data_sample/Training/{FOLDER_NAMES[n]}/{n}.jpg": encode_png(
            random_image(n + n % 2 * 50)
        )
        for n in range(6)
    }
    objects |= {
        "data_sample/same-length.jpg": b"old",
        "data_sample/only-here.JPG": valid_png,
        "data_sample/lost.jpg": valid_png,
    }
    return list(objects.items())


def _make_local_file_rows() -> list[tuple[str, bytes | None]]:
    files = {
        f"data_sample/Training/{FOLDER_NAMES[n % 10]}/{n}.jpg": encode_png(
            random_image(n)
        )
        for n in range(12)
    }
    names = [
        "a.jpg.bak",
        "a.JPG",
        "a.jpeg",
        "a.JPEG\n",
        "old.jpg/a.txt",
        "._a.jpg",
        "_x/a.jpg",
    ]
    files |= {
        f"data_sample/Training/Apple Red/{name}": encode_png(random_image(7))
        for name in names
    }
    files |= {
        "data_sample/Training/a/empty.jpg": b"",
        "data_sample/Training/a/text.jpg": b"text",
    }
    files |= {"data_sample/same-length.jpg": b"new", "data_sample/lost.jpg": None}
    return [
        *files.items(),
        ("data_sample_old/a.jpg", b"1"),
        ("desktop/data_sample/a.jpg", b"2"),
    ]


def _make_feature_rows(origins: list[str]) -> list[tuple]:
    rng = np.random.default_rng(3)
    directions = rng.normal(size=(6, 2048)) * np.array([[3], [2], [1], [1], [1], [1]])
    origins = [
        *origins[2:],
        *map(_make_origin, range(100, 150)),
        "x/Training/twin-b/1",
        "x/Training/twin-a/1",
        "x/t/1",
    ]
    values = (
        rng.normal(size=(len(origins), 6)) @ directions
        + rng.normal(size=(len(origins), 2048))
    ) / 8
    values = values.clip(0).round(2)
    values[:, 5], values[-3:] = 1.5, values[-1]
    vectors = values.tolist()
    vectors[3:9] = [
        None,
        [],
        [1.0] * 2047,
        *([*vectors[0][1:], last] for last in (None, np.nan, -np.inf)),
    ]
    rows = [(origin, day(30), vector) for origin, vector in zip(origins, vectors)]
    return rows + rows[:5] + [rows[11]] * 40


def _make_digit_rows() -> list[tuple]:
    rng = np.random.default_rng(4)
    images = [
        (rng.integers(0, 256, (28, 28)) * (rng.random((28, 28)) < 0.2)).tolist()
        for _ in range(400)
    ]
    rows = [
        (n * 7919 % 10007 - 50, "train" if n % 6 else "test", image, n % 11)
        for n, image in enumerate(images)
    ]
    first, rest = images[0][0], images[0][1:]
    edge_cases = [
        None,
        [],
        [[]],
        [None],
        [[1, 2], [3, 4], [5, 6]],
        rest,
        [None, *rest],
        [first[1:], *rest],
        [[0] * 28] * 28,
    ]
    edge_cases += [[[value, *first[1:]], *rest] for value in (None, -1, 256)] + [
        [first[1:], [0, *first], *rest[1:]]
    ]
    rows += [(20000 + n, "train", image, 3) for n, image in enumerate(edge_cases)]
    duplicates = [
        ("train", None),
        ("train", -1),
        ("Train", 1),
        ("test", 1),
        ("test", 1),
    ]
    return rows + [
        (30000 + n, split, images[1], label)
        for n, (split, label) in enumerate(duplicates)
    ]


def _make_score_rows() -> list[tuple]:
    rng, rows = np.random.default_rng(6), []
    classes = [0, 0, 1, 1, 2, 3, -1, None, 2**31 - 1]
    probabilities = [
        [0.5, 0.25, 0.25],
        [0.0, 1.0, 0.0, 0.0],
        [np.nan, np.inf, None],
        [],
        None,
        [-1.0, 2.0],
    ]
    for n in range(600):
        label, prediction = (
            classes[index] for index in rng.integers(len(classes), size=2)
        )
        phase, epoch = [("test", None), ("test", None), ("train", 1), ("Test", 2)][
            rng.integers(4)
        ]
        probability = probabilities[rng.integers(len(probabilities))]
        rows.append(
            (
                n * 31 % 1009,
                n % 3,
                phase,
                epoch,
                label,
                prediction,
                probability,
                day(n / 240),
            )
        )
    tied_rows = [
        (2000 + run_id, run_id, "test", None, 1, run_id % 2, None, day(0))
        for run_id in range(10, 16)
    ]
    return (
        rows
        + tied_rows
        + [(3000, 99, "test", None, None, 1, None, day(0))]
        + rows[:20]
        + [tied_rows[0]] * 300
    )
