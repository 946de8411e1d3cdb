-- uses: typed_snapshot
SELECT row_id, COLUMNS('race_(date|number)$|^fraction_|^pace_|(time|lengths|odds|purse|distance)$'),
       COLUMNS('_(rating|weight|age|finish|position)$')
FROM typed_snapshot
