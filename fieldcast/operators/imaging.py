"""Per-image pixel helpers run inside Arrow batches: decode, orient, crop, resize.

Only the formats met in raw photo folders are decoded here: PNG (8- or 16-bit
grey, grey+alpha, RGB, RGBA or palette, not interlaced) and uncompressed BMP
(8-bit palette, 24- or 32-bit). A file decodes only when it is complete; a
truncated stream, WebP, JPEG or any other content is reported as
undecodable. A caller with an imaging library can pass its own decode
function instead.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"


class DecodeError(ValueError):
    """The bytes are not a complete image this module can decode."""


def image_size(data: bytes) -> tuple[int, int]:
    """(width, height) of a completely decodable image."""
    arr = decode(data)
    return arr.shape[1], arr.shape[0]


def decode(data: bytes) -> np.ndarray:
    """Decode PNG or BMP bytes to an (height, width, 3) uint8 RGB array."""
    if data is None or len(data) == 0:
        raise DecodeError("empty file")
    data = bytes(data)
    if data.startswith(PNG_SIGNATURE):
        return _decode_png(data)
    if data[:2] == b"BM":
        return _decode_bmp(data)
    raise DecodeError("unsupported or unknown format")


def _paeth(a: int, b: int, c: int) -> int:
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    if pa <= pb and pa <= pc:
        return a
    return b if pb <= pc else c


def _unfilter(raw: bytes, height: int, stride: int, bpp: int) -> np.ndarray:
    buf = np.frombuffer(raw, dtype=np.uint8).reshape(height, stride + 1)
    out = np.zeros((height, stride), dtype=np.uint8)
    prev = np.zeros(stride, dtype=np.int64)
    for y in range(height):
        ftype, line = buf[y, 0], buf[y, 1:].astype(np.int64)
        if ftype == 0:
            cur = line
        elif ftype == 1:
            cur = (np.cumsum(line.reshape(-1, bpp), axis=0) & 0xFF).reshape(-1)
        elif ftype == 2:
            cur = (line + prev) & 0xFF
        elif ftype == 3:
            cur = line.tolist()
            up = prev.tolist()
            for x in range(stride):
                left = cur[x - bpp] if x >= bpp else 0
                cur[x] = (cur[x] + ((left + up[x]) >> 1)) & 0xFF
            cur = np.array(cur, dtype=np.int64)
        elif ftype == 4:
            cur = line.tolist()
            up = prev.tolist()
            for x in range(stride):
                left = cur[x - bpp] if x >= bpp else 0
                up_left = up[x - bpp] if x >= bpp else 0
                cur[x] = (cur[x] + _paeth(left, up[x], up_left)) & 0xFF
            cur = np.array(cur, dtype=np.int64)
        else:
            raise DecodeError(f"bad PNG filter {ftype}")
        out[y] = cur
        prev = cur
    return out


def _decode_png(data: bytes) -> np.ndarray:
    pos, idat, palette, header, ended = 8, [], None, None, False
    while pos + 8 <= len(data):
        length, ctype = struct.unpack(">I4s", data[pos:pos + 8])
        body = data[pos + 8:pos + 8 + length]
        if len(body) < length or pos + 12 + length > len(data):
            raise DecodeError("truncated PNG chunk")
        if ctype == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif ctype == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif ctype == b"IDAT":
            idat.append(body)
        elif ctype == b"IEND":
            ended = True
            break
        pos += 12 + length
    if header is None or not ended:
        raise DecodeError("incomplete PNG")
    width, height, depth, color, _, _, interlace = header
    if interlace or depth not in (8, 16) or width == 0 or height == 0:
        raise DecodeError("unsupported PNG layout")
    channels = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}.get(color)
    if channels is None:
        raise DecodeError("bad PNG colour type")
    bpp = channels * depth // 8
    try:
        raw = zlib.decompress(b"".join(idat))
    except zlib.error as e:
        raise DecodeError(f"corrupt PNG data: {e}") from e
    if len(raw) != height * (width * bpp + 1):
        raise DecodeError("PNG data size mismatch")
    px = _unfilter(raw, height, width * bpp, bpp)
    if depth == 16:
        px = px.reshape(height, width * channels, 2)[:, :, 0]
    px = px.reshape(height, width, channels)
    if color == 3:
        if palette is None:
            raise DecodeError("palette PNG without palette")
        return palette[np.minimum(px[:, :, 0], len(palette) - 1)]
    if channels in (1, 2):
        return np.repeat(px[:, :, :1], 3, axis=2)
    return np.ascontiguousarray(px[:, :, :3])


def _decode_bmp(data: bytes) -> np.ndarray:
    if len(data) < 54:
        raise DecodeError("truncated BMP header")
    offset, = struct.unpack("<I", data[10:14])
    width, height, _, bits, compression = struct.unpack("<iiHHI", data[18:34])
    if width <= 0 or height == 0 or compression not in (0, 3) or bits not in (8, 24, 32):
        raise DecodeError("unsupported BMP layout")
    rows = abs(height)
    stride = (width * bits + 31) // 32 * 4
    if len(data) < offset + stride * rows:
        raise DecodeError("truncated BMP pixels")
    buf = np.frombuffer(data, dtype=np.uint8, count=stride * rows, offset=offset).reshape(rows, stride)
    if bits == 8:
        header_size, = struct.unpack("<I", data[14:18])
        pal = np.frombuffer(data[14 + header_size:offset], dtype=np.uint8)
        pal = pal[: len(pal) // 4 * 4].reshape(-1, 4)[:, 2::-1]
        px = pal[np.minimum(buf[:, :width], len(pal) - 1)]
    else:
        step = bits // 8
        px = buf[:, : width * step].reshape(rows, width, step)[:, :, 2::-1]
    if height > 0:
        px = px[::-1]
    return np.ascontiguousarray(px)


def orient(arr: np.ndarray, orientation: int | None) -> np.ndarray:
    """Turn an image upright according to its EXIF orientation tag (1-8)."""
    o = int(orientation) if orientation is not None and not np.isnan(orientation) else 1
    if o == 2:
        return arr[:, ::-1]
    if o == 3:
        return arr[::-1, ::-1]
    if o == 4:
        return arr[::-1, :]
    if o == 5:
        return arr.transpose(1, 0, 2)
    if o == 6:
        return np.rot90(arr, k=-1)
    if o == 7:
        return arr.transpose(1, 0, 2)[::-1, ::-1]
    if o == 8:
        return np.rot90(arr, k=1)
    return arr


def oriented_size(width: int, height: int, orientation: int | None) -> tuple[int, int]:
    """Size after orientation: tags 5-8 swap width and height."""
    if orientation is not None and not np.isnan(orientation) and int(orientation) in (5, 6, 7, 8):
        return height, width
    return width, height


def crop_box(width: int, height: int) -> tuple[int, int, int, int]:
    """Centred square (left, top, right, bottom) of side min(width, height)."""
    side = min(width, height)
    left, top = (width - side) // 2, (height - side) // 2
    return left, top, left + side, top + side


def _lanczos(x: np.ndarray, a: int = 3) -> np.ndarray:
    out = np.sinc(x) * np.sinc(x / a)
    return np.where(np.abs(x) < a, out, 0.0)


def _resample_weights(n_in: int, n_out: int, a: int = 3) -> np.ndarray:
    scale = n_in / n_out
    fscale = max(scale, 1.0)
    support = a * fscale
    centers = (np.arange(n_out) + 0.5) * scale
    xs = np.arange(n_in) + 0.5
    w = _lanczos((xs[None, :] - centers[:, None]) / fscale, a)
    w[np.abs(xs[None, :] - centers[:, None]) > support] = 0.0
    w /= w.sum(axis=1, keepdims=True)
    return w


def resize(arr: np.ndarray, size: int) -> np.ndarray:
    """Lanczos-resample an (h, w, 3) image to (size, size, 3)."""
    wy = _resample_weights(arr.shape[0], size)
    wx = _resample_weights(arr.shape[1], size)
    rows = np.tensordot(wy, arr.astype(np.float64), axes=(1, 0))        # (size, w, c)
    out = np.tensordot(rows, wx, axes=(1, 1)).transpose(0, 2, 1)         # (size, size, c)
    return np.clip(np.rint(out), 0, 255).astype(np.uint8)


def normalize(data: bytes, orientation: int | None, size: int = 160, decoder=None) -> tuple[np.ndarray, int, int]:
    """Decode, orient, centre-crop and resize; returns (pixels, width, height before crop).

    ``decoder`` (bytes -> (h, w, 3) uint8 array, raising DecodeError) replaces
    the built-in PNG/BMP decoder, for example one backed by an imaging library.
    """
    arr = orient((decoder or decode)(data), orientation)
    h, w = arr.shape[:2]
    left, top, right, bottom = crop_box(w, h)
    return resize(arr[top:bottom, left:right], size), w, h
