"""Camera pipeline that derives violation findings from image files and object detections."""
