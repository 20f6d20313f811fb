SELECT line_no,
       CASE WHEN ('0x' || substr(md5('12345:' || line_no::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < 0.7
            THEN 'train' ELSE 'test' END AS part
FROM libsvm_points
