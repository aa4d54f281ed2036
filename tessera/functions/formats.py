"""BMP, TIFF and baseline JPEG pixels as numpy arrays, for image files that are not PNG.

Each decoder takes the bytes of one file and returns uint8 [C, H, W], with 1 channel
for grey and 3 for colour; alpha and padding channels are left out.
"""

from __future__ import annotations

import re
import struct
import zlib

import numpy as np


class DecodeError(ValueError):
    """The bytes are not an image that can be read."""


def _planes(pixels: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(pixels.transpose(2, 0, 1))


def _unpacked(rows: np.ndarray, bits: int, width: int) -> np.ndarray:
    """Values of 1, 2, 4 or 8 bits from the bytes of each row, first value in the highest bits."""
    shifts = np.arange(8 - bits, -1, -bits, dtype=np.uint8)
    return (rows[:, :, None] >> shifts & ((1 << bits) - 1)).reshape(len(rows), -1)[:, :width]


def decode_bmp(data: bytes) -> np.ndarray:
    """Uncompressed bitmaps: palettes of 1, 4 or 8 bits, and colours of 24 or 32 bits."""
    (start, header, width, height, _, bits, packing) = struct.unpack("<IIiiHHI", data[10:34])
    masks = struct.unpack("<III", data[54:66]) if packing == 3 else None
    if header < 40 or bits not in (1, 4, 8, 24, 32) or packing not in (0, 3) or masks not in (None, (0xFF0000, 0xFF00, 0xFF)):
        raise DecodeError(f"unsupported BMP ({bits} bits, packing {packing})")
    stride = (width * bits + 31) // 32 * 4
    if width <= 0 or height == 0 or len(data) < start + stride * abs(height):
        raise DecodeError("truncated BMP")
    rows = np.frombuffer(data, np.uint8, stride * abs(height), start).reshape(-1, stride)
    rows = rows[::-1] if height > 0 else rows
    if bits > 8:
        return _planes(rows[:, : width * bits // 8].reshape(len(rows), width, bits // 8)[:, :, 2::-1])
    palette = np.frombuffer(data[14 + header : start], np.uint8)
    palette = palette[: len(palette) // 4 * 4].reshape(-1, 4)
    return _planes(palette[_unpacked(rows, bits, width)][:, :, 2::-1])


# TIFF tag numbers.
WIDTH, HEIGHT, BITS, COMPRESSION, MEANING = 256, 257, 258, 259, 262
STRIPS, SAMPLES, STRIP_ROWS, STRIP_BYTES, PLANAR, PREDICTOR, PALETTE = 273, 277, 278, 279, 284, 317, 320
# TIFF value types and their struct codes: byte, short, long.
TIFF_TYPES = {1: "B", 3: "H", 4: "I"}


def _tiff_tags(data: bytes) -> tuple[str, dict[int, tuple]]:
    end = "<" if data[:2] == b"II" else ">"
    (at,) = struct.unpack(end + "I", data[4:8])
    (count,) = struct.unpack(end + "H", data[at : at + 2])
    tags = {}
    for entry in range(at + 2, at + 2 + 12 * count, 12):
        tag, kind, n = struct.unpack(end + "HHI", data[entry : entry + 8])
        if kind in TIFF_TYPES:
            code = f"{end}{n}{TIFF_TYPES[kind]}"
            size = struct.calcsize(code)
            place = entry + 8 if size <= 4 else struct.unpack(end + "I", data[entry + 8 : entry + 12])[0]
            tags[tag] = struct.unpack(code, data[place : place + size])
    return end, tags


def _unpack_bits(data: bytes) -> bytes:
    out, at = bytearray(), 0
    while at < len(data):
        n = data[at]
        if n < 128:
            out += data[at + 1 : at + 2 + n]
            at += 2 + n
        else:
            out += data[at + 1 : at + 2] * (257 - n if n > 128 else 0)
            at += 2 if n > 128 else 1
    return bytes(out)


def _unpack_lzw(data: bytes) -> bytes:
    """LZW as TIFF writes it: codes of 9 to 12 bits, 256 clears the table, 257 ends."""
    out, table, previous, held, bits, width = bytearray(), [], b"", 0, 0, 9
    for byte in data:
        held, bits = held << 8 | byte, bits + 8
        if bits < width:
            continue
        bits -= width
        code, held = held >> bits, held & ((1 << bits) - 1)
        if code == 257:
            break
        if code == 256:
            table, previous, width = [bytes([k]) for k in range(256)] + [b"", b""], b"", 9
            continue
        if code > len(table) or code == len(table) and not previous:
            raise DecodeError("corrupt TIFF data")
        piece = table[code] if code < len(table) else previous + previous[:1]
        if previous:
            table.append(previous + piece[:1])
        out += piece
        previous = piece
        width = min(12, max(9, (len(table) + 1).bit_length()))
    return bytes(out)


TIFF_UNPACK = {1: bytes, 5: _unpack_lzw, 8: zlib.decompress, 32946: zlib.decompress, 32773: _unpack_bits}


def decode_tiff(data: bytes) -> np.ndarray:
    """The first image of a TIFF file in strips: grey, palette or RGB, uncompressed or packed without loss."""
    end, tags = _tiff_tags(data)
    width, height = tags[WIDTH][0], tags[HEIGHT][0]
    bits, samples, meaning = tags.get(BITS, (1,)), tags.get(SAMPLES, (1,))[0], tags[MEANING][0]
    packing, predictor = tags.get(COMPRESSION, (1,))[0], tags.get(PREDICTOR, (1,))[0]
    plain = set(bits) == {8} or samples == 1 and bits[0] in (1, 2, 4) and predictor == 1
    if STRIPS not in tags or not plain or packing not in TIFF_UNPACK or predictor not in (1, 2) or meaning not in (0, 1, 2, 3):
        raise DecodeError(f"unsupported TIFF (bits {bits[0]}, compression {packing}, kind {meaning})")
    separate = samples > 1 and tags.get(PLANAR, (1,))[0] == 2
    stride = (width * (1 if separate else samples) * bits[0] + 7) // 8
    parts = [TIFF_UNPACK[packing](data[at : at + n]) for at, n in zip(tags[STRIPS], tags[STRIP_BYTES], strict=True)]
    # Packed strips may carry bytes beyond their rows.
    deep = min(tags.get(STRIP_ROWS, (height,))[0], height)
    strips = -(-height // deep)
    wanted = [stride * min(deep, height - k % strips * deep) for k in range(len(parts))]
    if width * height == 0 or len(parts) != strips * (samples if separate else 1) or any(len(p) < n for p, n in zip(parts, wanted, strict=True)):
        raise DecodeError("truncated TIFF")
    rows = np.frombuffer(b"".join(p[:n] for p, n in zip(parts, wanted, strict=True)), np.uint8).reshape(-1, stride)
    if bits[0] < 8:
        pixels = _unpacked(rows, bits[0], width)[None]
    elif separate:
        pixels = rows.reshape(samples, height, width)
    else:
        pixels = rows.reshape(height, width, samples).transpose(2, 0, 1)
    if predictor == 2:
        pixels = np.cumsum(pixels, axis=2, dtype=np.uint8)
    if meaning == 3:
        palette = np.array(tags[PALETTE]).reshape(3, -1) >> 8
        return palette.astype(np.uint8)[:, pixels[0]]
    if meaning < 2:
        grey = pixels[:1] * np.uint8(255 // ((1 << bits[0]) - 1))
        return np.ascontiguousarray(255 - grey if meaning == 0 else grey)
    return np.ascontiguousarray(pixels[:3])


#: Coefficients of an 8 x 8 block in stored order: along its diagonals, back and forth.
ZIGZAG = np.array(sorted(range(64), key=lambda k: (k // 8 + k % 8, k // 8 if (k // 8 + k % 8) % 2 else k % 8)))
_FREQUENCY = np.arange(8)[:, None]
#: Rows are the cosine waves of a block, scaled to length 1.
COSINES = np.cos((2 * np.arange(8) + 1) * _FREQUENCY * np.pi / 16) * np.where(_FREQUENCY == 0, np.sqrt(1 / 8), 0.5)


def _code_table(counts: bytes, symbols: bytes) -> tuple[list[int], list[int]]:
    """For each value of the next 16 bits, the length of the code that they start with, and its symbol."""
    lengths = np.repeat(np.arange(1, 17), list(counts))
    spans = 1 << (16 - lengths)
    spare = (1 << 16) - spans.sum()
    found = np.repeat(lengths, spans), np.repeat(np.frombuffer(symbols, np.uint8, len(lengths)), spans)
    return tuple(np.concatenate([v, np.zeros(spare, v.dtype)]).tolist() for v in found)


def _read_blocks(data: bytes, blocks: list[tuple[np.ndarray, tuple, tuple, int]]) -> None:
    """Fill the blocks of one stretch of coded data; each comes with its code tables and component."""
    data = data.replace(b"\xff\x00", b"\xff")
    padded = np.frombuffer(data + bytes(8), np.uint8).astype(np.int64)
    ahead = (padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]).tolist()
    at, last = 0, {}

    def number(size: int) -> int:
        value = ahead[at >> 3] >> (32 - (at & 7) - size) & ((1 << size) - 1)
        return value if value >> (size - 1) else value - (1 << size) + 1

    for block, first, others, component in blocks:
        place = 0
        while place < 64:
            lengths, symbols = others if place else first
            if at >= 8 * len(data):
                raise DecodeError("truncated JPEG")
            bits = ahead[at >> 3] >> (16 - (at & 7)) & 0xFFFF
            if not lengths[bits]:
                raise DecodeError("corrupt JPEG data")
            at += lengths[bits]
            skip, size = (symbols[bits] >> 4, symbols[bits] & 15) if place else (0, symbols[bits])
            if place and not size and skip < 15:
                break
            place += skip
            if size:
                block[place] = number(size)
                at += size
            if not place:
                last[component] = block[0] = block[0] + last.get(component, 0)
            place += 1


def decode_jpeg(data: bytes) -> np.ndarray:
    """Baseline JPEG with one scan: grey or colour, with any subsampling."""
    scales, codes, frame, restart, coded_as_rgb, at = {}, {}, None, 0, False, 2
    while True:
        marker, length = struct.unpack(">HH", data[at : at + 4])
        body, at = data[at + 4 : at + 2 + length], at + 2 + length
        if marker == 0xFFDB:
            while body:
                kind = ">64H" if body[0] >> 4 else ">64B"
                scales[body[0] & 15] = np.array(struct.unpack(kind, body[1 : 1 + struct.calcsize(kind)]))
                body = body[1 + struct.calcsize(kind) :]
        elif marker == 0xFFC4:
            while body:
                n = sum(body[1:17])
                codes[body[0]] = _code_table(body[1:17], body[17 : 17 + n])
                body = body[17 + n :]
        elif marker in (0xFFC0, 0xFFC1):
            depth, height, width, parts = struct.unpack(">BHHB", body[:6])
            frame = {body[k]: (body[k + 1] >> 4, body[k + 1] & 15, body[k + 2]) for k in range(6, 6 + 3 * parts, 3)}
        elif 0xFFC2 <= marker <= 0xFFCF:
            raise DecodeError("unsupported JPEG: not baseline")
        elif marker == 0xFFDD:
            (restart,) = struct.unpack(">H", body)
        elif marker == 0xFFEE and body[:5] == b"Adobe":
            coded_as_rgb = body[11] == 0
        elif marker == 0xFFDA:
            break
        elif marker < 0xFF01:
            raise DecodeError("malformed JPEG")
    if frame is None or depth != 8 or len(frame) not in (1, 3) or body[0] != len(frame) or not width * height:
        raise DecodeError("unsupported JPEG")
    if len(frame) == 1:
        frame = {name: (1, 1, scale) for name, (_, _, scale) in frame.items()}
    wide, high = max(f[0] for f in frame.values()), max(f[1] for f in frame.values())
    across, down = -(-width // (8 * wide)), -(-height // (8 * high))
    blocks = {name: np.zeros((down * v, across * h, 64), np.int64) for name, (h, v, _) in frame.items()}
    tables = {body[k]: (codes[body[k + 1] >> 4], codes[16 | body[k + 1] & 15]) for k in range(1, 1 + 2 * body[0], 2)}

    def units(start: int, stop: int):
        for unit in range(start, stop):
            row, column = divmod(unit, across)
            for name, (h, v, _) in frame.items():
                for k in range(h * v):
                    yield blocks[name][row * v + k // h, column * h + k % h], *tables[name], name

    end = re.compile(rb"\xff[^\x00\xd0-\xd7\xff]").search(data, at)
    if end is None:
        raise DecodeError("truncated JPEG")
    step = restart or across * down
    stretches = re.split(rb"\xff[\xd0-\xd7]", data[at : end.start()])
    if len(stretches) < -(-across * down // step):
        raise DecodeError("truncated JPEG")
    for start, stretch in zip(range(0, across * down, step), stretches, strict=False):
        _read_blocks(stretch, units(start, min(start + step, across * down)))

    planes = []
    for name, (h, v, scale) in frame.items():
        waves = np.zeros(blocks[name].shape)
        waves[..., ZIGZAG] = blocks[name] * scales[scale]
        pixels = COSINES.T @ waves.reshape(*waves.shape[:2], 8, 8) @ COSINES + 128
        plane = pixels.transpose(0, 2, 1, 3).reshape(waves.shape[0] * 8, -1)
        planes.append(np.clip(plane, 0, 255).repeat(high // v, axis=0).repeat(wide // h, axis=1)[:height, :width])
    found = np.stack(planes)
    if len(planes) == 3 and not coded_as_rgb:
        y, blue, red = found[0], found[1] - 128, found[2] - 128
        found = np.stack([y + 1.402 * red, y - 0.344136 * blue - 0.714136 * red, y + 1.772 * blue])
    return np.clip(np.rint(found), 0, 255).astype(np.uint8)


#: First bytes of a file and the decoder of its format.
DECODERS = {b"BM": ("BMP", decode_bmp), b"II*\0": ("TIFF", decode_tiff), b"MM\0*": ("TIFF", decode_tiff), b"\xff\xd8\xff": ("JPEG", decode_jpeg)}
