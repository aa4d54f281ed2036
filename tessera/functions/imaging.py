"""Per-image numpy helpers, applied to Arrow batches inside Spark tasks.

Images are uint8 or float arrays shaped [channels, height, width]. The
geometric kernels follow the usual tensor conventions: pixel centres at
half-integers, affine maps from output to input in normalised [-1, 1]
coordinates.
"""

from __future__ import annotations

import struct
import zlib
from functools import lru_cache

import numpy as np

from .formats import DECODERS, DecodeError

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# PNG colour type -> samples per pixel: grey, RGB, palette, grey+alpha, RGBA.
PNG_SAMPLES = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
#: Images are rotated in blocks of so many rows, which stay in the processor's cache.
ROWS_AT_ONCE = 56


def _unfilter(raw: bytes, height: int, stride: int, bpp: int) -> np.ndarray:
    out = np.zeros((height, stride), dtype=np.uint8)
    prev = np.zeros(stride, dtype=np.uint8)
    pos = 0
    for r in range(height):
        ftype = raw[pos]
        line = np.frombuffer(raw, dtype=np.uint8, count=stride, offset=pos + 1)  # bytes add up modulo 256
        pos += stride + 1
        if ftype == 0:
            cur = line
        elif ftype == 1:
            cur = np.cumsum(line.reshape(-1, bpp), axis=0, dtype=np.uint8).reshape(-1)
        elif ftype == 2:
            cur = line + prev
        elif ftype in (3, 4):
            cur_b = bytearray(stride)
            up = prev.tolist()
            vals = line.tolist()
            for i in range(stride):
                a = cur_b[i - bpp] if i >= bpp else 0
                b = up[i]
                if ftype == 3:
                    cur_b[i] = (vals[i] + ((a + b) >> 1)) & 0xFF
                else:
                    c = up[i - bpp] if i >= bpp else 0
                    p = a + b - c
                    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
                    pred = a if (pa <= pb and pa <= pc) else (b if pb <= pc else c)
                    cur_b[i] = (vals[i] + pred) & 0xFF
            cur = np.frombuffer(bytes(cur_b), dtype=np.uint8)
        else:
            raise DecodeError(f"bad PNG filter type {ftype}")
        out[r] = cur
        prev = cur
    return out


def decode_png(data: bytes) -> np.ndarray:
    """Decode 8-bit PNG bytes to uint8 [C, H, W]; C is 1 grey, 3 colour, 4 with alpha."""
    if data is None or len(data) < 8 or data[:8] != PNG_SIGNATURE:
        raise DecodeError("not a PNG image")
    pos, n = 8, len(data)
    header = None
    palette = None
    idat = []
    ended = False
    while pos + 8 <= n:
        length, ctype = struct.unpack(">I4s", data[pos : pos + 8])
        if pos + 12 + length > n:
            raise DecodeError("truncated PNG chunk")
        body = data[pos + 8 : pos + 8 + length]
        (crc,) = struct.unpack(">I", data[pos + 8 + length : pos + 12 + length])
        if zlib.crc32(ctype + body) & 0xFFFFFFFF != crc:
            raise DecodeError(f"bad CRC in {ascii(ctype.decode('latin-1'))[1:-1]} chunk")
        pos += 12 + length
        if ctype == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif ctype == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif ctype == b"IDAT":
            idat.append(body)
        elif ctype == b"IEND":
            ended = True
            break
    if header is None or not idat or not ended:
        raise DecodeError("truncated PNG: missing IHDR, IDAT or IEND")
    width, height, depth, ctype_id, _, _, interlace = header
    if depth != 8 or ctype_id not in PNG_SAMPLES or interlace != 0 or width == 0 or height == 0:
        raise DecodeError(f"unsupported PNG (depth {depth}, colour type {ctype_id}, interlace {interlace})")
    try:
        raw = zlib.decompress(b"".join(idat))
    except zlib.error as exc:
        raise DecodeError(f"corrupt PNG data: {exc}") from None
    bpp = PNG_SAMPLES[ctype_id]
    stride = width * bpp
    if len(raw) < (stride + 1) * height:
        raise DecodeError("truncated PNG image data")
    pix = _unfilter(raw, height, stride, bpp).reshape(height, width, bpp)
    if ctype_id == 3:
        if palette is None:
            raise DecodeError("palette PNG without PLTE")
        pix = palette[np.minimum(pix[..., 0], len(palette) - 1)]
    elif ctype_id == 4:
        grey, alpha = pix[..., :1], pix[..., 1:]
        pix = np.concatenate([grey, grey, grey, alpha], axis=2)
    return np.ascontiguousarray(pix.transpose(2, 0, 1))


def decode_image(data: bytes) -> np.ndarray:
    """Decode PNG, BMP, TIFF or JPEG bytes by their content, whatever the file's extension."""
    if data is None or len(data) == 0:
        raise DecodeError("empty file")
    data = bytes(data)
    name, decode = next((found for start, found in DECODERS.items() if data.startswith(start)), ("PNG", decode_png))
    try:
        return decode(data)
    except (struct.error, ValueError, LookupError, ArithmeticError, zlib.error) as exc:
        if isinstance(exc, DecodeError):
            raise
        raise DecodeError(f"malformed {name}: {exc}") from None


def to_rgb(img: np.ndarray) -> np.ndarray:
    """Grey copied to three channels; alpha dropped."""
    if img.shape[0] == 1:
        return np.repeat(img, 3, axis=0)
    return img[:3]


def to_grey(img: np.ndarray) -> np.ndarray:
    """One channel: grey unchanged, colour as rounded 0.299 R + 0.587 G + 0.114 B."""
    if img.shape[0] == 1:
        return img
    rgb = img[:3].astype(np.float64)
    grey = 0.299 * rgb[0] + 0.587 * rgb[1] + 0.114 * rgb[2]
    return np.clip(np.rint(grey), 0, 255).astype(np.uint8)[None]


def _axis_weights(n_in: int, n_out: int):
    d = np.arange(n_out, dtype=np.float64)
    s = np.maximum((d + 0.5) * n_in / n_out - 0.5, 0.0)
    i0 = np.minimum(np.floor(s).astype(np.int64), n_in - 1)
    i1 = np.minimum(i0 + 1, n_in - 1)
    frac = s - np.floor(s)
    return i0, i1, frac


def _blend_rows(x: np.ndarray, first: np.ndarray, second: np.ndarray, share: np.ndarray) -> np.ndarray:
    """New rows, each of a first and a second row of ``x``; ``share`` is the weight of the second."""
    near, far = x.take(first, axis=1), x.take(second, axis=1)
    near *= (1.0 - share)[:, None]
    far *= share[:, None]
    near += far
    return near


def _blend_both(img: np.ndarray, rows: tuple, columns: tuple) -> np.ndarray:
    """Blend the rows and then the columns of [C, H, W]; the image is turned in between, since whole rows are picked faster."""
    turned = np.ascontiguousarray(_blend_rows(img.astype(np.float64, copy=False), *rows).transpose(0, 2, 1))
    return _blend_rows(turned, *columns).transpose(0, 2, 1)


def resize_bilinear(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Bilinear resize with half-pixel centres and no antialiasing; float64 out."""
    return _blend_both(img, _axis_weights(img.shape[1], out_h), _axis_weights(img.shape[2], out_w))


@lru_cache(maxsize=256)
def antialias_weights(n_in: int, n_out: int) -> np.ndarray:
    """Weights [n_out, n_in] of a resize that averages over all source pixels in reach.

    An output pixel's centre is c = (d + 0.5) n_in / n_out and its reach f = max(n_in /
    n_out, 1); the source pixel s weighs max(0, 1 - |s + 0.5 - c| / f), over the sum.
    """
    centre = (np.arange(n_out)[:, None] + 0.5) * n_in / n_out
    weights = np.maximum(0.0, 1.0 - np.abs(np.arange(n_in) + 0.5 - centre) / max(n_in / n_out, 1.0))
    return weights / weights.sum(axis=1, keepdims=True)


def resize_antialiased(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Resize [C, H, W] along rows and columns with antialiasing; float64 out."""
    return antialias_weights(img.shape[1], out_h) @ img.astype(np.float64) @ antialias_weights(img.shape[2], out_w).T


def luma(img: np.ndarray) -> np.ndarray:
    """Unrounded grey [H, W]: grey images as they are, colour as 0.299 R + 0.587 G + 0.114 B."""
    return img[0].astype(np.float64) if img.shape[0] == 1 else np.tensordot([0.299, 0.587, 0.114], img[:3].astype(np.float64), 1)


def _source_grid(height: int, width: int, matrix: np.ndarray):
    j = np.arange(width, dtype=np.float64)
    i = np.arange(height, dtype=np.float64)
    x = (2.0 * j + 1.0) / width - 1.0
    y = (2.0 * i + 1.0) / height - 1.0
    xx, yy = np.meshgrid(x, y)
    sx = matrix[0, 0] * xx + matrix[0, 1] * yy
    sy = matrix[1, 0] * xx + matrix[1, 1] * yy
    return ((sx + 1.0) * width - 1.0) / 2.0, ((sy + 1.0) * height - 1.0) / 2.0


def rotation_matrix(degrees: float) -> np.ndarray:
    """Output-to-input map of a counter-clockwise rotation."""
    a = np.deg2rad(degrees)
    return np.array([[np.cos(a), -np.sin(a)], [np.sin(a), np.cos(a)]])


def affine_bilinear_border(img: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Resample through an output-to-input map, bilinear, border padding."""
    c, h, w = img.shape
    if matrix[0, 1] == 0 and matrix[1, 0] == 0:
        return _scale_bilinear_border(img, matrix[0, 0], matrix[1, 1])
    # One more column and row, so that the last pixels have neighbours, too; these weigh nothing.
    wide = w + 1
    padded = np.zeros((c, h + 1, wide))
    padded[:, :h, :w] = img
    flat = padded.reshape(c, -1)
    x = (2.0 * np.arange(w) + 1.0) / w - 1.0
    y = ((2.0 * np.arange(h) + 1.0) / h - 1.0)[:, None]
    x_of_column, x_of_row = ((matrix[0, 0] * x + 1.0) * w - 1.0) / 2.0, matrix[0, 1] * y * w / 2.0
    y_of_column, y_of_row = ((matrix[1, 0] * x + 1.0) * h - 1.0) / 2.0, matrix[1, 1] * y * h / 2.0
    out = np.empty((c, h, w))
    for start in range(0, h, ROWS_AT_ONCE):
        part = slice(start, start + ROWS_AT_ONCE)
        fx, fy = x_of_row[part] + x_of_column, y_of_row[part] + y_of_column
        np.clip(fx, 0.0, w - 1.0, out=fx)
        np.clip(fy, 0.0, h - 1.0, out=fy)
        x0, y0 = np.floor(fx), np.floor(fy)
        fx -= x0
        fy -= y0
        y0 *= wide
        y0 += x0
        at = y0.astype(np.intp)
        for values, target in zip(flat, out, strict=True):
            # Every place is inside, so it needs no check.
            top, right, bottom, corner = (values[shift:].take(at, mode="wrap") for shift in (0, 1, wide, wide + 1))
            right -= top
            right *= fx
            top += right
            corner -= bottom
            corner *= fx
            bottom += corner
            bottom -= top
            bottom *= fy
            np.add(top, bottom, out=target[part])
    return out


def _scale_bilinear_border(img: np.ndarray, across: float, down: float) -> np.ndarray:
    """The same for a map without rotation, along the rows and along the columns in turn."""

    def sources(size, scale):
        at = np.clip(((scale * ((2.0 * np.arange(size) + 1.0) / size - 1.0) + 1.0) * size - 1.0) / 2.0, 0.0, size - 1.0)
        first = np.floor(at).astype(np.intp)
        return first, np.minimum(first + 1, size - 1), at - first

    return _blend_both(img, sources(img.shape[1], down), sources(img.shape[2], across))


def nearest_source_index(height: int, width: int, degrees: float) -> np.ndarray:
    """Flat source index of each output pixel for a nearest rotation; -1 outside."""
    px, py = _source_grid(height, width, rotation_matrix(degrees))
    sx = np.rint(px).astype(np.int64)
    sy = np.rint(py).astype(np.int64)
    inside = (sx >= 0) & (sx < width) & (sy >= 0) & (sy < height)
    return np.where(inside, sy * width + sx, -1).reshape(-1)


def rotate_nearest_batch(flat: np.ndarray, height: int, width: int, degrees: np.ndarray) -> np.ndarray:
    """Rotate a batch of one-channel images [N, H*W] by per-image angles; zero fill."""
    n = flat.shape[0]
    j = np.arange(width, dtype=np.float64)
    i = np.arange(height, dtype=np.float64)
    xx, yy = np.meshgrid((2 * j + 1) / width - 1, (2 * i + 1) / height - 1)
    a = np.deg2rad(degrees)[:, None, None]
    sx = np.rint(((np.cos(a) * xx - np.sin(a) * yy + 1) * width - 1) / 2).astype(np.int64)
    sy = np.rint(((np.sin(a) * xx + np.cos(a) * yy + 1) * height - 1) / 2).astype(np.int64)
    inside = (sx >= 0) & (sx < width) & (sy >= 0) & (sy < height)
    idx = np.where(inside, sy * width + sx, 0).reshape(n, -1)
    out = np.take_along_axis(flat, idx, axis=1)
    return np.where(inside.reshape(n, -1), out, 0)


def flip_horizontal(img: np.ndarray) -> np.ndarray:
    """Mirror each row of [C, H, W]."""
    return img[:, :, ::-1]
