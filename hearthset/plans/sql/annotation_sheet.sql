-- A blank row for each collected file without a finished annotation.
SELECT filename, false AS tv_present, false AS fireplace_present, '' AS tv_bbox, '' AS fireplace_bbox,
       '' AS room_type, 0 AS quality_score
FROM (SELECT filename FROM photo_records
      EXCEPT
      SELECT filename FROM annotation_rows WHERE quality_score BETWEEN 1 AND 5)
