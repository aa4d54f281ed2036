"""Images in other formats than PNG. Java's image library writes them."""

import numpy as np
import pytest

from tessera.functions.imaging import DecodeError, decode_image, to_rgb

from .pngs import png_bytes


def java_image(spark, img):
    """A java.awt.image.BufferedImage with the pixels of [H, W] or [H, W, 3], read from a PNG."""
    jvm = spark._jvm
    return jvm.javax.imageio.ImageIO.read(jvm.java.io.ByteArrayInputStream(png_bytes(img)))


def encoded(spark, img, kind, packing=None):
    """The bytes of ``img`` in format ``kind``, as Java writes them."""
    jvm = spark._jvm
    out, writer = jvm.java.io.ByteArrayOutputStream(), jvm.javax.imageio.ImageIO.getImageWritersByFormatName(kind).next()
    settings = writer.getDefaultWriteParam()
    if packing:
        settings.setCompressionMode(2)
        settings.setCompressionType(packing)
    stream = jvm.javax.imageio.ImageIO.createImageOutputStream(out)
    writer.setOutput(stream)
    writer.write(None, jvm.javax.imageio.IIOImage(java_image(spark, img), None, None), settings)
    stream.close()
    return bytes(out.toByteArray())


def picture(height, width, colours):
    """Made-up smooth waves with some sharp corners."""
    y, x = np.mgrid[:height, :width]
    img = np.stack([127 + 90 * np.sin((x + 3 * k) / 7) * np.cos(y / (5 + k)) for k in range(colours)], axis=2)
    img[2:5, 3:9] = 250
    return img.astype(np.uint8) if colours > 1 else img[:, :, 0].astype(np.uint8)


CASES = [("bmp", None), *(("tiff", p) for p in (None, "LZW", "Deflate", "PackBits", "ZLib"))]


@pytest.mark.parametrize("kind,packing", CASES)
@pytest.mark.parametrize("shape", [(37, 21, 1), (50, 33, 3), (1, 1, 3), (90, 120, 1)])
def test_lossless_formats_keep_every_pixel(spark, kind, packing, shape):
    img = picture(*shape)
    got = to_rgb(decode_image(encoded(spark, img, kind, packing)))
    assert (got == to_rgb(decode_image(png_bytes(img)))).all()


def test_noise_survives_a_full_code_table(spark):
    img = np.random.default_rng(1).integers(0, 256, (120, 130), dtype=np.uint8)
    assert (decode_image(encoded(spark, img, "tiff", "LZW"))[0] == img).all()


@pytest.mark.parametrize("shape", [(37, 21, 1), (64, 64, 1), (50, 33, 3)])
def test_jpeg_is_close_to_the_picture(spark, shape):
    img = np.clip(picture(*shape), 30, 220)
    got = decode_image(encoded(spark, img, "jpg")).astype(int)
    want = img[None] if img.ndim == 2 else img.transpose(2, 0, 1)
    assert got.shape == want.shape and np.abs(got - want).mean() < 6


@pytest.mark.parametrize("kind", ["bmp", "tiff", "jpg"])
def test_cut_off_files_are_errors(spark, kind):
    data = encoded(spark, picture(40, 30, 3), kind)
    for size in (3, 20, len(data) // 2):
        with pytest.raises(DecodeError):
            decode_image(data[:size])
