"""Reference query results, computed row by row in NumPy without using pixelframe.

:class:`ReferenceTables` reads a folder of tables. Each public method that :class:`BruteForceQueries` adds is named
after a query and produces that query's expected rows.
"""

import hashlib
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache, cached_property

import numpy as np
import pyarrow.parquet as pq

CHANNEL_MEANS = np.array([103.939, 116.779, 123.68])


def label_of(origin):
    return origin.split("/")[-2] if "/" in origin else None


def md5(pixels):
    return hashlib.md5(pixels.astype(np.uint8).tobytes()).hexdigest()


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return {key: np.array(values) for key, values in groups.items()}


def group_by_label(values):
    return group_by_key((label_of(origin), value) for origin, value in values.items())


def filter_training(values):
    return {origin: value for origin, value in values.items() if "/Training/" in origin}


def to_pixel_array(image):
    height, width, channels, data = (
        image[name] for name in ("height", "width", "nchannels", "data")
    )
    if (
        None in (height, width, data)
        or height < 1
        or width < 1
        or channels not in (1, 3, 4)
    ):
        return None
    return (
        np.array(list(data)).reshape(height, width, channels)
        if len(data) == height * width * channels
        else None
    )


def image_header(pixels):
    return (
        (-1, -1, -1, -1)
        if pixels is None
        else (*pixels.shape, {1: 0, 3: 16, 4: 24}[pixels.shape[2]])
    )


def decode_png(content):
    """Decode a complete 8-bit PNG to grey, BGR or BGRA pixels. Return None for non-PNG or truncated content."""
    if not content.startswith(b"\x89PNG") or content[-8:-4] != b"IEND":
        return None
    width, height, _, colour_type = struct.unpack(">IIBB", content[16:26])
    channels = {0: 1, 2: 3, 6: 4}[colour_type]
    offset = 8
    compressed = b""
    while offset < len(content):
        length, chunk_type = struct.unpack(">I4s", content[offset : offset + 8])
        compressed += (
            content[offset + 8 : offset + 8 + length] if chunk_type == b"IDAT" else b""
        )
        offset += length + 12
    rows = [[0] * (width + 1) * channels]
    for filter_type, *scanline in (
        np.frombuffer(zlib.decompress(compressed), np.uint8)
        .reshape(height, -1)
        .tolist()
    ):
        row = [0] * channels
        for index, value in enumerate(scanline):
            left, up, up_left = row[index], rows[-1][index + channels], rows[-1][index]
            paeth = filter_type == 4 and min(
                (left, up, up_left), key=lambda x: abs(left + up - up_left - x)
            )
            row.append(
                (value + (0, left, up, (left + up) // 2, paeth)[filter_type]) % 256
            )
        rows.append(row)
    pixels = np.array(rows)[1:, channels:].reshape(height, width, channels)
    return pixels[:, :, [2, 1, 0, 3][:channels]] if channels > 1 else pixels


@cache
def cubic_weights(n, m):
    weights = []
    for out_index in range(m):
        distances = [
            abs(i + 0.5 - (out_index + 0.5) * n / m) / max(n / m, 1) for i in range(n)
        ]
        kernel = [
            (
                1.5 * t**3 - 2.5 * t**2 + 1
                if t < 1
                else (t < 2) * (-0.5 * t**3 + 2.5 * t**2 - 4 * t + 2)
            )
            for t in distances
        ]
        scaled_weights = np.array(kernel) * 2**22 / sum(kernel)
        weights.append(np.sign(scaled_weights) * np.floor(abs(scaled_weights) + 0.5))
    return np.array(weights)


def resize(pixels, height=224, width=224):
    pixels = pixels[:, :, :3]
    for axis, size in ((1, width), (0, height)):
        sums = np.moveaxis(
            np.tensordot(cubic_weights(pixels.shape[axis], size), pixels, (1, axis)),
            0,
            axis,
        )
        pixels = ((sums.astype(np.int64) + 2**21) >> 22).clip(0, 255)
    return pixels


def to_grey(pixels):
    return (
        pixels
        if pixels.shape[2] == 1
        else pixels[:, :, :3].sum(axis=2, keepdims=True) // 3
    )


def to_colour(pixels):
    return pixels[:, :, [0, 0, 0]] if pixels.shape[2] == 1 else pixels[:, :, :3]


def softmax(logits):
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def principal_axes(vectors, k):
    """Compute the top k eigenvalues and sign-normalized axes (as rows) by SVD. Low-rank input may give fewer than k."""
    matrix = np.array(list(vectors))
    _, singular_values, axes = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    return singular_values[:k] ** 2 / (len(matrix) - 1), np.array(
        [a * np.sign(a[abs(a).argmax()]) for a in axes[:k]]
    )


def project(vectors, training_vectors=None):
    axes = principal_axes(
        (vectors if training_vectors is None else training_vectors).values(), 2
    )[1]
    return {key: axes @ vector for key, vector in vectors.items()}


def nearest(vector, centroids):
    return min(
        (
            (((vector - centroid) ** 2).sum(), name)
            for name, centroid in centroids.items()
        ),
        default=(None, None),
    )[::-1]


class ReferenceTables:
    def __init__(self, folder):
        self._folder = folder

    def rows(self, table):
        return pq.read_table(f"{self._folder}/{table}.parquet").to_pylist()

    def _layers(self, table):
        rows = sorted(self.rows(table), key=lambda row: row["layer_no"])
        return [
            (np.reshape(row["weights"], (-1, row["n_out"])), np.array(row["bias"]))
            for row in rows
        ]

    @cached_property
    def _backbone(self):
        return self._layers("backbone_layers")

    def feature_map(self, pixels):
        features = to_colour(resize(pixels)) - CHANNEL_MEANS
        for weights, bias in self._backbone[:-1]:
            k = round((len(weights) / features.shape[2]) ** 0.5)
            kernel = weights.reshape(k, k, features.shape[2], -1)
            features = np.maximum(
                bias
                + sum(
                    features[dy::k, dx::k] @ kernel[dy, dx]
                    for dy, dx in np.ndindex(k, k)
                ),
                0,
            )
        return features.reshape(49, -1)

    def embed(self, pixels):
        return self.feature_map(pixels).mean(axis=0)

    def probabilities(self, embedding):
        return softmax(embedding @ self._backbone[-1][0] + self._backbone[-1][1])

    @cached_property
    def photos(self):
        return {
            row["origin"]: pixels
            for row in self.rows("photos")
            if (pixels := to_pixel_array(row)) is not None
        }

    @cached_property
    def embeddings(self):
        return {origin: self.embed(pixels) for origin, pixels in self.photos.items()}

    @cached_property
    def vectors(self):
        vectors = {
            row["origin"]: np.array(row["features"] or [], float)
            for row in self.rows("stored_features")
        }
        return {
            origin: v
            for origin, v in vectors.items()
            if len(v) == 2048 and np.isfinite(v).all()
        }

    @cached_property
    def points(self):
        return project(self.vectors)

    @cached_property
    def digits(self):
        def is_valid_scanline(scanline):
            return len(scanline or []) == 28 and all(
                value is not None and 0 <= value <= 255 for value in scanline
            )

        rows = [
            r
            for r in self.rows("digits")
            if len(r["pixels"] or []) == 28 and all(map(is_valid_scanline, r["pixels"]))
        ]
        return {
            row["digit_id"]: {**row, "x": np.ravel(row["pixels"]) / 255} for row in rows
        }

    @cached_property
    def _puts(self):
        rows = [
            r
            for r in self.rows("photo_arrivals")
            if r["change_kind"] == "put" and r["image"]
        ]
        rows = [
            r
            for r in rows
            if r["image"]["origin"] is not None
            and to_pixel_array(r["image"]) is not None
        ]
        return {
            (r["arrival_id"], r["image"]["origin"]): self.embed(
                to_pixel_array(r["image"])
            )
            for r in rows
        }

    def _files(self, prefix, table="bucket_objects", key_col="object_key"):
        """Decode the files that a scan of the prefix would return. Undecodable files map to None."""
        contents = {
            row[key_col]: row["content"]
            for row in self.rows(table)
            if row[key_col].startswith(prefix)
        }
        folders = {
            path[:end]
            for path in contents
            for end, char in enumerate(path)
            if char == "/"
        }
        visible_paths = (
            path
            for path in contents
            if not any(part[:1] in ("", "_", ".") for part in path.split("/"))
        )
        return {
            path: decode_png(contents[path])
            for path in visible_paths
            if contents[path] and path not in folders
        }

    def images(self, *scan_args):
        return {
            key: pixels
            for key, pixels in self._files(*scan_args).items()
            if pixels is not None
        }

    def _digit_activations(self, layers, inputs):
        activations = [inputs]
        for weights, bias in layers[:-1]:
            activations.append(np.maximum(activations[-1] @ weights + bias, 0))
        return activations, softmax(activations[-1] @ layers[-1][0] + layers[-1][1])

    @cached_property
    def _digit_probabilities(self):
        layers = self._layers("digit_model_layers")
        return {
            key: self._digit_activations(layers, row["x"])[1]
            for key, row in self.digits.items()
        }


class BruteForceQueries(ReferenceTables):
    def scan_image_tree(self):
        for key, pixels in self._files("dataset/").items():
            yield key, label_of(key), *image_header(pixels), (
                None if pixels is None else md5(pixels)
            )

    def single_image_read(self):
        key, pixels = min(self._files("dataset/Training/").items())
        yield key, *image_header(pixels), (
            0 if pixels is None else pixels.size
        ), "origin,height,width,nchannels,mode,data"

    def scan_jpeg_uploads(self):
        for key, pixels in self.images("data_sample/").items():
            if ".jpg" in key.split("/")[-1]:
                yield key, label_of(key), *pixels.shape[:2], *to_colour(pixels).mean(
                    axis=(0, 1)
                )[::-1]

    def image_tree_to_pca_csv(self):
        embeddings = {
            key: self.embed(pixels)
            for key, pixels in self.images("dataset/Training/").items()
        }
        return [
            (key, label_of(key), *point) for key, point in project(embeddings).items()
        ]

    def upload_and_project_jpegs(self):
        images = self.images("data_sample/Training/", "local_files", "file_path")
        embeddings = {
            key: self.embed(pixels)
            for key, pixels in images.items()
            if ".jpg" in key.split("/")[-1]
        }
        return [
            (key, label_of(key), *point) for key, point in project(embeddings).items()
        ]

    def grey_resize_folders(self):
        for key, pixels in self.images("dataset/").items():
            if key.count("/") == 3:
                yield key, label_of(key), *pixels.shape[:2], md5(
                    to_grey(pixels)
                ), 224, 224, md5(resize(to_grey(pixels)))

    def grey_classify_folders(self):
        for key, pixels in self.images("dataset/").items():
            if key.count("/") == 3:
                probabilities = self.probabilities(self.embed(to_grey(resize(pixels))))
                yield key, label_of(key), md5(
                    to_grey(resize(pixels))
                ), probabilities.argmax(), probabilities.max()

    def resize_bicubic(self):
        for origin, pixels in self.photos.items():
            resized = resize(pixels)
            yield origin, resized.shape[2], md5(resized), resized.sum()

    def grey_order_difference(self):
        for origin, pixels in self.photos.items():
            a = resize(to_grey(pixels))
            b = to_grey(resize(pixels))
            yield origin, md5(a), md5(b), (a != b).sum(), abs(a - b).max()

    def dual_rgb_tensors(self):
        for origin, pixels in self.photos.items():
            rgb = to_colour(pixels)[:, :, ::-1]
            yield origin, label_of(origin), rgb.size, md5(rgb), 150528, md5(resize(rgb))

    def model_input_tensors(self):
        for origin, pixels in self.photos.items():
            tensor = resize(to_colour(pixels)) - CHANNEL_MEANS
            weighted_mean_square = np.average(
                tensor.ravel() ** 2, weights=np.arange(1, tensor.size + 1)
            )
            yield origin, tensor.size, *tensor.mean(axis=(0, 1)), weighted_mean_square

    def class_mean_images(self):
        for label, origins in group_by_label(
            {origin: origin for origin in self.photos}
        ).items():
            mean = sum(
                resize(to_colour(self.photos[origin])) for origin in origins
            ) // len(origins)
            yield label, len(origins), md5(mean), mean.sum()

    def pooled_embeddings(self):
        return [
            (origin, label_of(origin), e, np.linalg.norm(e))
            for origin, e in self.embeddings.items()
        ]

    def spatial_feature_maps(self):
        for origin, pixels in self.photos.items():
            for cell_no, cell in enumerate(self.feature_map(pixels)):
                yield origin, cell_no, cell.sum(), cell @ np.arange(1, 2049), cell.max()

    def top_five_classes(self):
        for origin, embedding in self.embeddings.items():
            ranked = sorted(
                enumerate(self.probabilities(embedding)), key=lambda pair: -pair[1]
            )
            yield from (
                (origin, rank, *pair) for rank, pair in enumerate(ranked[:5], 1)
            )

    def network_class_by_label(self):
        for label, embeddings in group_by_label(self.embeddings).items():
            for class_no, confidences in group_by_key(
                (p.argmax(), p.max()) for p in self.probabilities(embeddings)
            ).items():
                yield label, class_no, len(confidences), len(confidences) / len(
                    embeddings
                ), confidences.mean()

    def grey_colour_agreement(self):
        grey_by_label = group_by_label(
            {
                origin: self.embed(to_grey(resize(pixels)))
                for origin, pixels in self.photos.items()
            }
        )
        for label, colour_embeddings in group_by_label(self.embeddings).items():
            same_class = self.probabilities(colour_embeddings).argmax(
                axis=1
            ) == self.probabilities(grey_by_label[label]).argmax(axis=1)
            distances = np.linalg.norm(colour_embeddings - grey_by_label[label], axis=1)
            yield label, len(
                same_class
            ), same_class.sum(), distances.mean(), distances.max()

    def feature_table_upsert(self):
        table = {
            origin: (None, embedding) for origin, embedding in self.embeddings.items()
        }
        for row in sorted(
            self.rows("photo_arrivals"),
            key=lambda row: (row["event_time"], row["arrival_id"]),
        ):
            origin = row["image"] and row["image"]["origin"]
            table[origin] = row["arrival_id"], self._puts.get(
                (row["arrival_id"], origin)
            )
        return [
            (key, label_of(key), arrival_id, np.linalg.norm(e))
            for key, (arrival_id, e) in table.items()
            if e is not None
        ]

    def label_projection_table(self):
        points = project(filter_training(self.embeddings))
        labels = sorted(group_by_label(points))
        return [
            (origin, label_of(origin), labels.index(label_of(origin)), *point)
            for origin, point in points.items()
        ]

    def pca_components(self):
        for component, (eigenvalue, axis) in enumerate(
            zip(*principal_axes(self.vectors.values(), 2)), 1
        ):
            yield from (
                (component, position, loading, eigenvalue)
                for position, loading in enumerate(axis)
            )

    def pca_explained_variance(self):
        eigenvalues = np.append(
            principal_axes(self.vectors.values(), 50)[0], np.zeros(50)
        )[:50]
        total_variance = np.var(list(self.vectors.values()), axis=0, ddof=1).sum()
        return zip(
            range(1, 51),
            eigenvalues,
            eigenvalues / total_variance,
            eigenvalues.cumsum() / total_variance,
        )

    def pca_project_held_out(self):
        points = project(self.vectors, filter_training(self.vectors))
        return [
            (origin, label_of(origin), "/Training/" in origin, *point)
            for origin, point in points.items()
        ]

    def pca_reconstruction_error(self):
        axes = principal_axes(self.vectors.values(), 50)[1]
        mean = np.mean(list(self.vectors.values()), axis=0)
        for origin, vector in self.vectors.items():
            centred = vector - mean
            yield origin, label_of(origin), (centred**2).sum(), (
                (centred - axes @ centred @ axes) ** 2
            ).sum()

    def class_separation(self):
        points_by_label = {
            label: points
            for label, points in group_by_label(self.points).items()
            if label is not None
        }
        centroids = {
            label: points.mean(axis=0) for label, points in points_by_label.items()
        }
        for label, points in points_by_label.items():
            nearest_label, sq_distance = nearest(
                centroids[label],
                {name: c for name, c in centroids.items() if name != label},
            )
            yield label, len(points), *centroids[label], points.var(
                axis=0
            ).sum() ** 0.5, nearest_label, sq_distance**0.5

    def projection_density_grid(self):
        low = np.min(list(self.points.values()), axis=0)
        span = np.ptp(list(self.points.values()), axis=0)
        cells = (
            (label_of(o), *np.minimum(64 * (p - low) / span, 63).astype(int))
            for o, p in self.points.items()
        )
        return [(*cell, count) for cell, count in Counter(cells).items()]

    def nearest_centroid_labels(self):
        centroids = {
            label: group.mean(axis=0)
            for label, group in group_by_label(filter_training(self.vectors)).items()
        }
        return [
            (o, label_of(o), *nearest(v, centroids))
            for o, v in self.vectors.items()
            if "/Training/" not in o
        ]

    def kmeans_from_class_centres(self):
        vectors = {
            origin: vector for origin, vector in self.vectors.items() if "/" in origin
        }
        centroids = {
            label: group.mean(axis=0)
            for label, group in group_by_label(vectors).items()
        }
        for _ in range(10):
            clusters = group_by_key(
                (nearest(vector, centroids)[0], vector) for vector in vectors.values()
            )
            centroids |= {name: group.mean(axis=0) for name, group in clusters.items()}
        return [
            (origin, label_of(origin), *nearest(vector, centroids))
            for origin, vector in vectors.items()
        ]

    def head_gradient_descent(self):
        vectors = filter_training(self.vectors)
        inputs = np.array([[*vector, 1] for vector in vectors.values()])
        targets = np.eye(2)[
            [int(label_of(origin).startswith("Apple")) for origin in vectors]
        ]
        weights = velocity = np.zeros((2049, 2))
        for step in range(21):
            probabilities = softmax(inputs @ weights)
            yield step, len(inputs), -np.log(
                (probabilities * targets).sum(axis=1)
            ).mean(), np.linalg.norm(weights)
            velocity = 0.9 * velocity - 0.0001 * inputs.T @ (
                probabilities - targets
            ) / len(inputs)
            weights = weights + velocity

    def digits_pixel_projection(self):
        points = project({key: row["x"] for key, row in self.digits.items()})
        return [
            (key, self.digits[key]["label"], *point) for key, point in points.items()
        ]

    def digits_predict(self):
        for row in self.rows("digits"):
            p = self._digit_probabilities.get(row["digit_id"])
            yield row["digit_id"], row["label"], *(
                (None, None) if p is None else (p.argmax(), p.max())
            )

    def saved_model_precision_recall(self):
        valid_rows = [
            (r, self._digit_probabilities[key])
            for key, r in self.digits.items()
            if r["label"] in range(10)
        ]
        for split, pairs in group_by_key(
            (row["split"], (row["label"], p.argmax())) for row, p in valid_rows
        ).items():
            for class_no in np.unique(pairs):
                (n_labelled, n_predicted), n_correct = (pairs == class_no).sum(
                    axis=0
                ), (pairs == class_no).all(axis=1).sum()
                yield split, class_no, n_labelled, n_predicted, n_correct, n_correct / max(
                    n_predicted, 1
                ), n_correct / max(
                    n_labelled, 1
                )

    def worst_digit_errors(self):
        for label in range(10):
            probabilities = {
                key: p
                for key, p in self._digit_probabilities.items()
                if self.digits[key]["label"] == label
            }
            errors = [
                (max(p[label], 1e-7), key, p.argmax())
                for key, p in probabilities.items()
                if p.argmax() != label
            ]
            for rank, (probability, key, prediction) in enumerate(
                sorted(errors)[:10], 1
            ):
                yield label, rank, key, prediction, -np.log(probability)

    def digits_weight_averaging(self):
        rows = [
            r
            for _, r in sorted(self.digits.items())
            if r["split"] == "train" and r["label"] in range(10)
        ]
        inputs = np.array([row["x"] for row in rows])
        targets = np.eye(10)[[row["label"] for row in rows]]
        initial_model = global_model = [
            np.vstack(layer) for layer in self._layers("digit_model_layers")
        ]
        for round_no in range(6):
            probabilities = self._digit_activations(
                [(w[:-1], w[-1]) for w in global_model], inputs
            )[1]
            loss = -np.log(
                np.maximum((probabilities * targets).sum(axis=1), 1e-7)
            ).mean()
            yield round_no, len(rows), loss, sum(
                ((a - b) ** 2).sum() for a, b in zip(global_model, initial_model)
            ) ** 0.5
            shards = [
                (inputs[start : start + 256], targets[start : start + 256])
                for start in range(0, len(rows), 256)
            ]
            local_models = [self._train_shard(global_model, *shard) for shard in shards]
            global_model = [
                np.average(layer, axis=0, weights=[len(x) for x, _ in shards])
                for layer in zip(*local_models)
            ]

    def _train_shard(self, global_model, inputs, targets):
        model = list(global_model)
        velocity = [0] * len(global_model)
        for step, start in enumerate(range(0, len(inputs), 64)):
            activations, outputs = self._digit_activations(
                [(w[:-1], w[-1]) for w in model], inputs[start : start + 64]
            )
            error = (outputs - targets[start : start + 64]) / len(outputs)
            learning_rate = 0.01 / (1 + 0.000001 * step)
            for index in reversed(range(len(model))):
                gradient = np.vstack([activations[index].T @ error, error.sum(axis=0)])
                error = error @ model[index][:-1].T * (activations[index] > 0)
                velocity[index] = 0.9 * velocity[index] - learning_rate * gradient
                model[index] = (
                    model[index] + 0.9 * velocity[index] - learning_rate * gradient
                )
        return model

    def stream_embed_arrivals(self):
        return [
            (*key, label_of(key[1]), np.linalg.norm(embedding))
            for key, embedding in self._puts.items()
        ]

    def stream_project_arrivals(self):
        return [
            (*key, label_of(key[1]), *p)
            for key, p in project(self._puts, filter_training(self.embeddings)).items()
        ]

    def stream_pca_refresh(self):
        matrix = np.array(list(self.vectors.values()))
        for component, (eigenvalue, axis) in enumerate(
            zip(*principal_axes(matrix, 2)), 1
        ):
            yield component, len(matrix), eigenvalue, eigenvalue / matrix.var(
                axis=0, ddof=1
            ).sum(), matrix.mean(axis=0) @ axis
